"""The command line runs the jobs end to end."""

import shutil

import pytest

from slotgrid.cli import STREAMS, main
from slotgrid.sources.schemas import SCHEMAS
from slotgrid.storage.table import Table
from tests.support import rows_of


def refuse_everyone(message):
    raise TimeoutError


@pytest.fixture
def run(spark, tmp_path):
    return lambda *arguments: main(
        [*map(str, arguments), "--output", str(tmp_path / "out")]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: Table(spark, str(tmp_path / "out" / name))


@pytest.mark.parametrize("report", ["enrollment", "occupancy"])
def test_a_report_is_published_unless_strict_mode_objects(
    run, stored, awkward_dir, caplog, report
):
    assert run(report, "--tables", awkward_dir, "--strict") == 1
    assert "rows claim" in caplog.text and not stored("worksheet").exists()
    assert run(report, "--tables", awkward_dir) == 0
    assert (
        stored("worksheet").read().count() > 1
        and stored("set_aside").read().count() > 0
    )


def test_a_campaign_goes_through_the_named_sender_despite_a_dry_run(
    run, stored, make_sources
):
    command = [
        "remind",
        "--tables",
        make_sources(bot_users=[(1, None), (1, "Art")]).folder,
    ]
    assert (
        run(*command, "--campaign", "spring", "--sender", f"{__name__}:refuse_everyone")
        == 0
    )
    assert run(*command, "--campaign", "spring") == 0
    assert rows_of(stored("dry_run/send_log").read().select("outcome")) == [("sent",)]
    command += ["--sender", "slotgrid.sinks.delivery:contact_nobody"]
    assert run(*command, "--campaign", "spring", "--per-second", 30, "--lanes", 2) == 0
    outcomes = stored("send_log").read().select("run_no", "outcome")
    assert rows_of(outcomes) == [(1, "timeout"), (2, "sent")]
    assert run(*command) == 0 and stored("receipts").read().count() == 2


@pytest.mark.parametrize("stream", STREAMS)
def test_a_stream_catches_up_and_stops(run, stored, awkward_dir, tmp_path, stream):
    for table in SCHEMAS:
        (inbox := tmp_path / "inbox" / table).mkdir(parents=True)
        shutil.copy(f"{awkward_dir}/{table}.parquet", inbox)
    options = [
        "--tables",
        awkward_dir,
        "--inbox",
        tmp_path / "inbox",
        "--until-drained",
    ]
    assert run("follow", stream, *options) == 0
    # A worksheet is first written by a refresh; the other tables exist before the first batch.
    commits = 1 if stream in ("enrollment", "occupancy") else 2
    assert (
        stored(stream).latest().version == commits and stored(stream).read().count() > 0
    )


def test_a_query_is_shown_or_stored(run, stored, awkward_dir, capsys):
    assert main(["query", "occupancy_by_time", "--tables", awkward_dir]) == 0
    assert "overbooked" in capsys.readouterr().out
    assert run("query", "occupancy_by_time", "--tables", awkward_dir) == 0
    assert "overbooked" in stored("occupancy_by_time").read().columns
