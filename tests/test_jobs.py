"""Test invariants shared across jobs, and the CLI."""

import re

import pytest

from qxbook import cli
from qxbook.jobs import discover_jobs
from qxbook.sources.store import Store
from tests.support import get_physical_plan, collect_sorted_tuples, write_book

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_book(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "name",
    [
        "policy_valuation",
        "sensitivity_grid",
        "reserve_runoff",
    ],
)
def test_broadcasts_rates_and_scans_policies_once(
    spark, awkward_dir, as_if_large, name
):
    plan = get_physical_plan(JOBS[name](spark, awkward_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("policies.parquet") == 1 and "holder_name" not in plan


def test_cli_updates_store(spark, empty_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "output")
    basis = "{'base_rate': 2, 'max_rate': 0.5}"
    path_args = ["--data", empty_dir, "--store", store_dir, "--output", output_dir]
    cli.main(["life_table_build", *path_args, "--basis", basis])
    assert set(collect_sorted_tuples(spark.read.parquet(output_dir), "qx")) == {(0.5,)}
    assert Store.open(spark, store_dir).read("mortality_life_table").count() == 252
    cli.main(
        [
            "life_table_build",
            "--data",
            empty_dir,
            "--store",
            store_dir,
            "--ages",
            "[30, 45]",
        ]
    )
    assert Store.open(spark, store_dir).read("mortality_life_table").count() == 8


def test_cli_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)
