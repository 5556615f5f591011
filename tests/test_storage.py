"""Tests for stored tables, watermarks, the current and legacy lake layouts, and scratch paths."""

import os
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.support import assert_rows, create_df, landed, parse_utc, write_crawl
from viewledger.entities import PLAYLIST
from viewledger.plans.lake.extracts import lake_write_daily
from viewledger.plans.lake.landing import find_missing_rows
from viewledger.plans.staging.incremental import run_incremental_load
from viewledger.plans.staging.legacy import load_legacy_files
from viewledger.sources.lake import LakeTable
from viewledger.sources.legacy_lake import LegacyLake, read_legacy_lake
from viewledger.sources.scratch import new_scratch_path
from viewledger.sources.tables import StoredTable

DAILY_SCHEMA = "id string, export_date string"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path / "table"), StructType.fromDDL(DAILY_SCHEMA), "export_date"
    )


def test_table_supports_append_partition_overwrite_and_full_overwrite(spark, table):
    assert not table.exists()
    assert_rows(table.read(), [])
    table.append(create_df(spark, DAILY_SCHEMA, [("a", "01"), ("b", "02")]))
    table.append(create_df(spark, DAILY_SCHEMA, [("c", "02")]))
    snapshot_df = table.read()

    table.replace_partitions(create_df(spark, DAILY_SCHEMA, [("d", "02"), ("e", "03")]))
    assert_rows(table.read(), [("a", "01"), ("d", "02"), ("e", "03")])
    assert_rows(table.read(["03", "04"]), [("e", "03")])
    assert len(table.superseded_folders()) == 2

    table.replace(create_df(spark, DAILY_SCHEMA, []))
    assert_rows(table.read(), [])
    assert_rows(snapshot_df, [("a", "01"), ("b", "02"), ("c", "02")])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(create_df(spark, DAILY_SCHEMA, [("a", "01")]))
    failing_df = spark.range(8).selectExpr(
        "if(id = 7, raise_error('stop'), 'b') AS id", "'01' AS export_date"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    assert_rows(table.read(), [("a", "01")])


def test_table_ignores_uncommitted_files(spark, table):
    table.replace(create_df(spark, DAILY_SCHEMA, [("a", "01")]))
    uncommitted_dir = Path(
        table.path, "write=00000002-killed-replace", "export_date=01"
    )
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(pa.table({"id": ["half"]}), uncommitted_dir / "part.parquet")
    table.append(create_df(spark, DAILY_SCHEMA, [("b", "01")]))
    assert_rows(table.read(), [("a", "01"), ("b", "01")])


def test_watermarks_never_move_backwards(warehouse):
    early = parse_utc("2024-03-10T05:30:00.000001")
    late = parse_utc("2025-01-01")
    warehouse.marks.advance(
        [("playlist", late), ("all_videos", early), ("video_details", None)]
    )
    warehouse.marks.advance([("playlist", early)])
    assert warehouse.marks.current() == {"playlist": late, "all_videos": early}


def test_scratch_path_requires_shared_storage_on_cluster():
    mock_spark = Mock(
        **{"sparkContext.master": "yarn", "conf.get.return_value": "s3a://shared/tmp/"}
    )
    assert new_scratch_path(mock_spark, "step").startswith(
        "s3a://shared/tmp/viewledger/step-"
    )

    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "step")


def test_lake_appends_only_missing_rows(spark, tmp_path):
    schema = "arrival_no long, export_date string"
    day = "20250102"
    lake = LakeTable(spark, str(tmp_path / "lake"), StructType.fromDDL(schema))
    assert_rows(lake.read(), [])
    for arrival_numbers in ([1, 1], [1, 2, 2]):
        df = create_df(
            spark, schema, [(arrival_no, day) for arrival_no in arrival_numbers]
        )
        lake.append(find_missing_rows(lake, df, [day]))
    assert_rows(lake.read(), [(1, day), (2, day)])
    files = list(tmp_path.glob("lake/year=2025/month=01/day=02/*.parquet"))
    assert [pq.read_metadata(f).row_group(0).column(0).compression for f in files] == [
        "SNAPPY"
    ] * 2


def test_lake_does_not_commit_temp_files_from_interrupted_write(spark, tmp_path):
    stale_task_dir = (
        tmp_path / "_temporary/0/task_0001_m_000000/year=2025/month=01/day=02"
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(pa.table({"id": ["a"]}), stale_task_dir / "part-killed.parquet")
    lake = LakeTable(spark, str(tmp_path), StructType.fromDDL(DAILY_SCHEMA))
    lake.append(create_df(spark, DAILY_SCHEMA, [("a", "20250102")]))
    assert_rows(lake.read(), [("a", "20250102")])


def test_rerun_overwrites_only_its_channel_and_day(spark, tmp_path, warehouse):
    rows = [
        landed("20250101", playlist_id="p", video_id="other day"),
        landed("20250102", playlist_id="p", video_id="replaced"),
        landed("20250102", playlist_id="q", video_id="other channel"),
        landed(
            "20250102",
            playlist_id="p",
            video_id=None,
            landed_at=parse_utc("2025-01-02T12:00"),
        ),
    ]
    crawl_dir = write_crawl(tmp_path / "crawl", all_videos=rows)
    for _ in range(2):
        lake_df = lake_write_daily(spark, crawl_dir, warehouse.root)
        assert_rows(
            lake_df.select("video_id"), [("other day",), ("other channel",), (None,)]
        )


def write_old_file(root, key, titles, modified_at):
    path = root / key
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table({"playlist_id": ["p"] * len(titles), "playlist_title": titles}), path
    )
    os.utime(path, (parse_utc(modified_at).timestamp(),) * 2)


def test_legacy_lake_reads_exact_folder_strictly_after_watermark(spark, tmp_path):
    for key, title, modified_at in (
        (
            "playlist/year=2024/month=01/playlist20240105.parquet",
            "on",
            "2024-01-05T10:00:00",
        ),
        (
            "playlist/year=2024/month=01/playlist20240104.parquet",
            "late",
            "2024-01-05T10:00:01",
        ),
        ("playlist/playlist20240103.parquet", "undated", "2024-01-03"),
        (
            "playlist/year=2024/month=01/playlist20240106.parquet.tmp",
            "partial",
            "2024-01-06",
        ),
        (
            "playlist_old/year=2024/month=01/playlist20240106.parquet",
            "look-alike",
            "2024-01-06",
        ),
    ):
        write_old_file(tmp_path, key, [title], modified_at)
    schema = StructType.fromDDL("playlist_title string")
    folder = f"{tmp_path}/playlist"
    late_row = ("late", "20240104", "2024", "01")
    all_rows = [
        late_row,
        ("on", "20240105", "2024", "01"),
        ("undated", None, None, None),
    ]
    assert_rows(read_legacy_lake(spark, folder, schema), all_rows)
    assert_rows(
        read_legacy_lake(spark, folder, schema, parse_utc("2024-01-05T10:00:00")),
        [late_row],
    )

    (tmp_path / "empty").mkdir()
    for name in ("empty", "missing"):
        assert_rows(read_legacy_lake(spark, f"{tmp_path}/{name}", schema), [])


def test_incremental_load_reloads_overwritten_legacy_file(spark, tmp_path, warehouse):
    key = "playlist/year=2024/month=01/playlist20240105.parquet"
    lake = LegacyLake(spark, tmp_path)
    for titles, modified_at in (
        (["first", "last"], "2024-01-05"),
        (["corrected"], "2024-01-06"),
    ):
        write_old_file(tmp_path, key, titles, modified_at)
        run_incremental_load(lake, warehouse, [PLAYLIST])
        staged_df = warehouse.staging(PLAYLIST).read()
        assert_rows(
            staged_df.select("playlist_title", "export_date"),
            [(titles[-1], "20240105")],
        )
    assert run_incremental_load(lake, warehouse, [PLAYLIST])[0].row_count == 0


@pytest.mark.parametrize(
    ("mode", "rejected", "staged"),
    [("overwrite", 0, ("undated", None)), ("snapshot", 1, ("dated", "20240105"))],
)
def test_undated_and_unreadable_legacy_files_are_reported(
    spark, tmp_path, warehouse, mode, rejected, staged
):
    root = tmp_path / "old"
    entity = PLAYLIST.loaded_as(mode, PLAYLIST.key)
    write_old_file(
        root, "playlist/year=2024/month=01/p20240105.parquet", ["dated"], "2024-01-05"
    )
    write_old_file(root, "playlist/z.parquet", ["undated"], "2024-01-04")
    # Simulate a corrupt Parquet file.
    (root / "playlist/year=2024/month=01/p20240106.parquet").write_bytes(b"not Parquet")

    for expected_counts in ((2, rejected), (0, 0)):
        (batch,) = load_legacy_files(warehouse, {entity: LegacyLake(spark, root)})
        assert (batch.row_count, batch.rejected_count) == expected_counts
    assert_rows(
        warehouse.staged(entity).select("playlist_title", "export_date"), [staged]
    )
    quarantine_df = warehouse.table("quarantine", f"{entity.staging_name}_files").read()
    assert_rows(quarantine_df.select("problem"), [("undated",), ("unreadable",)])
