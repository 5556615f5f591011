"""Helpers for building small test corpora."""

import random

from pyspark.sql.types import StructType

from viewledger.sources.files import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string"


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    return create_literal_df(spark, StructType.fromDDL(schema), rows)


def random_text(seed, num_words):
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "pé", "zu", "an", "ße"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def with_conflicting_columns(df, *column_names):
    """Add string columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names))


def sorted_distinct_documents(rows):
    """Return distinct (doc_id, text) rows sorted by ID, nulls last."""
    return sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
