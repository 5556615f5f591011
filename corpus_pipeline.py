"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage consumes the full output of the previous stage, and all but the last preserve the input
schema. Null and empty texts are treated as non-toxic and as duplicates of each other, and are never
sampled during mixing. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from viewledger.llm.decontamination import drop_contaminated
from viewledger.llm.frames import store
from viewledger.llm.mixing import mixed_documents
from viewledger.llm.queries import (
    NUM_SHARDS,
    TOXICITY_THRESHOLD,
    held_out_model,
    read_table,
    weighted_mix,
)
from viewledger.llm.sharding import shard_documents
from viewledger.llm.simhash import drop_near_duplicates
from viewledger.llm.toxicity.scoring import drop_toxic
from viewledger.session import build_session
from viewledger.sources.scratch import delete_materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained using the `labels` table."""
    return drop_toxic(
        docs,
        held_out_model(docs, read_table(spark, sf_dir, "labels")),
        TOXICITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with a `benchmark` item."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source meets its target word count."""
    mixed_df = mixed_documents(docs, weighted_mix(docs))
    if "n_chars" in docs.columns:
        mixed_df = mixed_df.withColumn("n_chars", length("text").cast("long"))
    return mixed_df


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and a `slot` within that shard."""
    return shard_documents(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_df = store(stage(spark, docs, sf_dir))
        delete_materialized(docs)
        docs = output_df
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder, which gets one folder per shard")
    args = parser.parse_args()
    sharded_df = run(build_session(), args.corpus)
    sharded_df.sort("shard", "slot").write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
