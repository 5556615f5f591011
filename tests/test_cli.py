"""Tests for the command-line interface."""

import pytest

from tests.support import assert_rows, collect_sorted_rows
from viewledger import cli
from viewledger.jobs import discover_jobs
from viewledger.plans.dashboard.cards import latest_counters


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command, *extra_args):
        cli.main([*command.split(), *map(str, extra_args)])
        return capsys.readouterr().out

    return run_command


def test_list_describes_every_job_with_full_sentence(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)
    assert "--set strict=false" in run("list load_merge")


def test_run_applies_settings_and_writes_report(spark, run, odd_crawl, tmp_path):
    output = tmp_path / "top"
    run("run top_videos_per_channel --set n=1 --data", odd_crawl, "--output", output)
    assert_rows(spark.read.parquet(str(output)).select("rank_no").distinct(), [(1,)])


@pytest.mark.parametrize(
    ("mistake", "message"),
    [("--set n=1", "no setting n"), ("--warehouse w", "stores nothing")],
)
def test_rejects_unsupported_job_options(run, mistake, message):
    with pytest.raises(SystemExit, match=message):
        run(f"run latest_counters --data crawl {mistake}")


def test_rejects_setting_with_wrong_type(run):
    with pytest.raises(SystemExit, match="n takes a value like 10"):
        run("run top_videos_per_channel --data crawl --set n=many")


def test_loads_legacy_lake_from_write_log_and_compacts(run, odd_crawl, warehouse):
    log_path = f"{odd_crawl}/lake_objects.parquet"
    stdout = run(
        "load all_videos --write-log --data", log_path, "--warehouse", warehouse.root
    )
    assert " 0 read" not in stdout
    rows_before = collect_sorted_rows(warehouse.find("staging", "all_videos").read())
    assert "compacted" in run("compact staging all_videos --warehouse", warehouse.root)
    assert_rows(warehouse.find("staging", "all_videos").read(), rows_before)


def test_load_prints_table_name_and_reads_nothing_on_rerun(run, odd_crawl, warehouse):
    command = (
        "load playlist --mode snapshot --data",
        odd_crawl,
        "--warehouse",
        warehouse.root,
    )
    assert run(*command).startswith("playlist_snapshot_by_playlist_id_export_date: 1")
    assert ": 0 read" in run(*command)
