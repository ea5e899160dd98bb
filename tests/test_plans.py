"""Test physical plan properties that jobs need in order to scale to large inputs."""

import re
import shutil
from types import SimpleNamespace

import pytest

from meteolake import runtime
from meteolake.functions.rows import arrival
from meteolake.queries.registry import all_queries
from tests.support import get_executed_plan

QUERIES = all_queries()


@pytest.fixture
def plan(spark, small_dir, configured):
    """Return a function that plans a named query as if every table were too large to broadcast."""
    configured({"spark.sql.autoBroadcastJoinThreshold": -1})
    configured({"spark.sql.maxMetadataStringLength": 10_000})
    return lambda name: get_executed_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize(
    "name",
    [
        "outlook_replay",
        "explode_payloads",
        "missing_station_years",
        "find_orphans",
        "rain_probability_reliability",
        "fill_missing_temperatures",
    ],
)
def test_plan_has_no_python_udf_cross_join_forced_broadcast_or_single_partition(
    plan, name
):
    assert not re.findall(
        "Python|InArrow|Cartesian|Broadcast|SinglePartition", plan(name)
    )


def test_forecasts_are_partially_deduplicated_before_first_shuffle(plan):
    nodes = re.findall(
        r"Exchange|WindowGroupLimit.*Partial|FileScan", plan("curate_forecasts")
    )
    assert [node.split()[0] for node in nodes] == [
        "Exchange",
        "WindowGroupLimit",
        "FileScan",
    ]


def test_unused_measures_are_pruned_before_shuffle(plan):
    after_shuffle = plan("wind_rose").split("Partial")[0]
    assert "racha" in after_shuffle and "tmax" not in after_shuffle


def test_weekly_anomalies_do_not_require_monthly_history(spark, small_dir, tmp_path):
    for name in ("daily_records", "station_inventory", "province_keys"):
        shutil.copy(f"{small_dir}/../sf0.01/{name}.parquet", tmp_path)
    assert not QUERIES["province_weekly_anomalies"](spark, str(tmp_path)).isEmpty()


def test_listings_do_not_read_file_bodies(plan):
    assert "body" not in plan("changed_partitions") + plan("missing_station_years")


def test_cluster_requires_shared_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_path_is_under_shared_folder(spark):
    shared_folder = spark.conf.get(runtime.CHECKPOINT_SETTING)
    assert runtime.new_scratch_path(spark, "work").startswith(f"{shared_folder}/work-")
