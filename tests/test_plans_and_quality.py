"""Physical plans (pruning, pushdown, map-side reduction, no Python in the
hot path), the quality rules, and the daily entry points."""

import json
from coinlake.plans import queries as q
from coinlake.plans import transform
from tests.helpers import assets, ts

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_snapshot_limits_before_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = q.latest_market_snapshot(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan
