"""Watermarks that track the progress of incremental loads.

A table has one *file watermark* per source, which is compared with the time at which rows landed
in that source. Comments and replies also have a *row watermark*, which is compared with their
update timestamps.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import StringType, StructType, TimestampType

from viewledger.entities import ENTITIES, Entity
from viewledger.functions.casts import utc_time
from viewledger.sources.files import create_literal_df
from viewledger.sources.tables import StoredTable

WATERMARK_SCHEMA = (
    StructType().add("table_name", StringType()).add("last_updated", TimestampType())
)
WATERMARK_NAMES = (
    *(entity.name for entity in ENTITIES),
    *(entity.row_mark for entity in ENTITIES if entity.updated_at),
)

# The file watermark of a table that has never been loaded.
INITIAL_WATERMARK = datetime(2000, 1, 1, tzinfo=UTC)


def micros_to_datetime(micros: int | None) -> datetime | None:
    """Convert `unix_micros` to a UTC datetime. Collected timestamps would be in local time."""
    if micros is None:
        return None
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)


def is_after_watermark(timestamp: Column, watermark: datetime | None) -> Column:
    """Check that a timestamp is strictly after the watermark, or just non-null if there is none."""
    return timestamp.isNotNull() if watermark is None else timestamp > lit(watermark)


def filter_after_watermark(df: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the lake rows that landed after the file watermark, or all rows if there is none."""
    return (
        df
        if watermark is None
        else df.filter(is_after_watermark(col("landed_at"), watermark))
    )


def filter_up_to_watermark(df: DataFrame, watermark: datetime) -> DataFrame:
    """Return the lake rows that landed at or before the file watermark."""
    return df.filter(col("landed_at") <= lit(watermark))


def filter_updated_posts(
    posts: DataFrame, entity: Entity, watermarks: Mapping[str, datetime]
) -> DataFrame:
    """Return comments or replies with an ID and a valid update time after the row watermark."""
    is_new = is_after_watermark(
        utc_time(entity.updated_at), watermarks.get(entity.row_mark)
    )
    return posts.dropna(subset=entity.id).filter(is_new)


def get_watermarks(
    df: DataFrame, names: Sequence[str] = WATERMARK_NAMES
) -> dict[str, datetime]:
    """Collect the named watermarks, omitting nulls. Defaults to the nine for the crawled tables."""
    watermarks = df.filter(col("table_name").isin(*names)).dropna()
    rows = watermarks.select("table_name", unix_micros("last_updated")).collect()
    return {name: micros_to_datetime(micros) for name, micros in rows}


class WatermarkTable:
    """A stored table of watermarks, keyed by name."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, WATERMARK_SCHEMA)

    def current(self, names: Sequence[str] = WATERMARK_NAMES) -> dict[str, datetime]:
        """Return the named watermarks, omitting any that are unset."""
        return get_watermarks(self.table.read(), names)

    def newest(self) -> datetime | None:
        """Return the latest of all watermarks, or `None` if there are none."""
        if not self.table.exists():
            return None
        return micros_to_datetime(
            self.table.read().agg(F.max(unix_micros("last_updated"))).first()[0]
        )

    def names_after(self, cutoff: datetime) -> list[str]:
        """Collect the names of watermarks after `cutoff` (one per table or day, never per row)."""
        newer = self.table.read().filter(
            is_after_watermark(col("last_updated"), cutoff)
        )
        return sorted(name for name, _ in newer.collect())

    def upsert(self, watermarks: DataFrame) -> None:
        """Upsert watermarks by name. A watermark never moves backwards."""
        combined = self.table.read().unionByName(
            watermarks.select(WATERMARK_SCHEMA.names)
        )
        latest = F.max("last_updated").alias("last_updated")
        self.table.replace(combined.groupBy("table_name").agg(latest))

    def advance(self, watermarks: Iterable[tuple[str, datetime | None]]) -> None:
        """Advance the named watermarks, skipping `None`. Call only after their rows are stored."""
        updates = [(name, watermark) for name, watermark in watermarks if watermark]
        if updates:
            self.upsert(create_literal_df(self.table.spark, WATERMARK_SCHEMA, updates))
