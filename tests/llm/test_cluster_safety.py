"""Tests for the operators' cluster requirements and fault tolerance."""

import io
import pickle
import re

import pytest
from pyspark import TaskContext, cloudpickle

from tests.llm import test_suffix_dedup
from tests.llm.support import table
from viewledger.llm import decontamination, frames, mixing, neighbours, pii, simhash
from viewledger.llm.html_text.blocks import page_blocks
from viewledger.llm.line_dedup import dedup_lines
from viewledger.llm.sharding import shard_documents
from viewledger.llm.suffix_dedup import doubling, pieces
from viewledger.llm.suffix_dedup.removal import remove_duplicate_substrings
from viewledger.llm.toxicity.model import judge

EXECUTOR_CALLABLES = [
    decontamination._match_texts,
    doubling._rank_runs,
    judge,
    mixing.permute,
    mixing.shard_counts,
    neighbours._search_cell,
    page_blocks,
    pieces._split_segments,
    pieces._iter_segments,
    pii._find_pii_spans,
    simhash._link_buckets,
    simhash._simhash,
]


class LibraryFreeUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith("viewledger")
        return super().find_class(module, name)


@pytest.mark.parametrize("function", EXECUTOR_CALLABLES)
def test_executor_callables_unpickle_without_library_installed(function):
    LibraryFreeUnpickler(io.BytesIO(cloudpickle.dumps(function))).load()


@pytest.mark.parametrize(
    "operator", [dedup_lines, lambda docs: shard_documents(docs, 2)]
)
def test_line_dedup_and_sharding_avoid_python_udfs_and_cross_joins(
    spark, monkeypatch, capsys, operator
):
    def explain_and_materialize(df, materialize=frames.materialize):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(frames, "materialize", explain_and_materialize)
    explain_and_materialize(
        operator(table(spark, [(n, f"line {n % 3}") for n in range(9)]))
    )
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_suffix_ranks_are_consistent_across_task_retries(spark, monkeypatch):
    def fail_first_attempt(batches, rank_runs=doubling._rank_runs):
        for batch in rank_runs(batches):
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")

    monkeypatch.setattr(doubling, "_rank_runs", fail_first_attempt)
    # Small Arrow batches also force many runs of equal pairs to cross batch boundaries.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        rows = test_suffix_dedup.make_overlapping_documents()
        result = remove_duplicate_substrings(
            table(spark, rows), anchor_shares=()
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert test_suffix_dedup.summary(
        result
    ) == test_suffix_dedup.brute_force_substring_dedup(rows, 100)
