"""Tests for the command-line interface."""

import pytest

from panelscore import cli
from panelscore.config import ScoringConfig
from panelscore.sources import tables
from panelscore.sources.warehouse import Warehouse
from tests.support import to_multiset


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)


def test_list_shows_all_jobs_tasks_and_streams(capsys):
    cli.main(["list"])
    assert {*cli.JOBS, *cli.TASKS, *cli.STREAMS} <= set(capsys.readouterr().out.split())


def test_config_overrides_are_parsed_by_field_type():
    parsed = cli.parse_config(
        ["clamp=True", "baseline_years=2015,2020", "missing_pillar=skip"]
    )
    assert parsed == ScoringConfig(
        clamp=True, baseline_years=(2015, 2020), missing_pillar="skip"
    )


@pytest.mark.parametrize(
    "assignment", ["colour=red", "tier_buckets=1", "clamp=maybe", "clamp"]
)
def test_invalid_config_override_raises_usage_error(assignment):
    with pytest.raises(SystemExit):
        cli.main(["run", "top_countries", "--data", "unread", "--set", assignment])


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ("run wide_clean --data d --warehouse w", "no use for --warehouse"),
        ("run top_countries --data d --database b", "no use for --database"),
        ("run release_diff --data d --set clamp=True", "no use for --set"),
        (
            "stream ingest_lines --arrivals a --warehouse w --set clamp=True",
            "no use for --set",
        ),
        ("run full_refresh --data d", "needs --warehouse"),
        ("run top_countries", "needs --data"),
        ("maintain rescore --warehouse w --data d", "no use for --data"),
        ("maintain recover --warehouse w --batch b", "no use for --batch"),
        ("maintain apply_corrections --warehouse w", "needs --batch"),
        ("maintain apply_rules --warehouse w --metadata m", "needs --overrides"),
        ("maintain rescore --warehouse w --overrides o", "no use for --overrides"),
    ],
)
def test_unsupported_or_missing_options_raise_usage_error(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
    assert complaint in capsys.readouterr().err


def test_stream_ingests_available_csv_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse_dir = str(tmp_path / "warehouse")
    landing_dir.mkdir()
    lines = ["Country Name" + ",1" * 69, "", "Aland,A,Gas,E.GAS" + "," * 66 + "2.5"]
    (landing_dir / "drop.csv").write_text("\r\n".join(lines) + "\r\n", "utf-8-sig")
    path_args = [
        "--data",
        "unread",
        "--arrivals",
        str(landing_dir),
        "--warehouse",
        warehouse_dir,
    ]
    cli.main(["stream", "ingest_lines", *path_args])
    read_table = Warehouse(spark, warehouse_dir).read
    expected_row = ("drop.csv", 3, "Aland", "A", "Gas", "E.GAS", 2025, 2.5)
    assert to_multiset(read_table(tables.INGESTED_PANEL)) == {expected_row: 1}
    assert to_multiset(read_table(tables.BAD_LINES)) == {
        ("drop.csv", 2, "\r", "empty"): 1
    }
