"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from citytide.cli import main
from citytide.jobs import discover_jobs
from citytide.plans.maps.measures import zone_adjacency
from tests.support import arrival, assert_matches_sql, at, read_script


def test_refresh_accepts_target_and_arrivals_only_options(
    spark, tables, tmp_path, capsys
):
    folder = tables(
        subway_arrivals=[
            arrival("r", at("07:00"), station) for station in ("가람", "나루")
        ]
    )
    command = [
        "refresh",
        "--input",
        folder,
        "--out-dir",
        str(tmp_path),
        "--target",
        "2026-07-13 07:30",
    ]
    main([*command, "--arrivals-only", "--featured", "나루"])
    assert [path.name for path in tmp_path.iterdir()] == ["arrivals.js"]
    document = read_script(tmp_path / "arrivals.js", "ARRIVALS")
    assert [station["name"] for station in document["stations"]] == ["나루", "가람"]
    assert "2026-07-13 07:00" in capsys.readouterr().out
    main(command)
    assert len(list(tmp_path.iterdir())) == 3


def test_run_executes_job_and_saves_result(spark, rough, tmp_path):
    main(
        ["run", "zone_adjacency", "--input", rough, "--save", str(tmp_path / "result")]
    )
    assert_matches_sql(
        zone_adjacency, spark.read.parquet(str(tmp_path / "result")), rough
    )


def test_run_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "zone_adjacency", "--input", "tables", "--out-dir", "out"])
    assert "zone_adjacency takes no --out-dir" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command", [["refresh", "--arrivals-only"], ["run", "arrival_board_export"]]
)
def test_arrival_board_jobs_require_target(capsys, command):
    with pytest.raises(SystemExit):
        main([*command, "--input", "tables", "--out-dir", "out"])
    assert "needs --target" in capsys.readouterr().err


def test_list_describes_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()
