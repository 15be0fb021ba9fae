"""Values at the edges, bad records beside good ones, and stored tables that
must equal a full rebuild. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coinlake import schemas
from coinlake.functions import numeric, timeparse
from coinlake.operators import analytics
from coinlake.plans import refresh
from coinlake.streaming import jobs


@pytest.mark.parametrize("values, mean", [([2e27, 2.0], 1e27), ([6e25, 7e25], 6.5e25), ([2e-13, 2e-13], 2e-13), ([0.1, 0.2, 0.3], 0.2), ([None, 5.0], 5.0)])
def test_exact_mean_holds_any_double(spark, values, mean):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert df.agg(numeric.exact_mean(F.col("v"))).first()[0] == pytest.approx(mean, rel=1e-12)


def test_bars_without_ticks_roll_up_to_no_mean(spark):
    at = dt.datetime(2026, 3, 2, 12)
    bar = ("ABC", 2.0, 2.0, 1.0, 3.0, 0.5, 2.0, 2.0, 0, at, at + dt.timedelta(minutes=1), at + dt.timedelta(minutes=1))
    row = analytics.rollup_minute_bars(spark.createDataFrame([bar], schemas.nullable(schemas.MINUTE_BARS)), 60).first()
    assert (row.avg_price, row.price_stddev, row.record_count, row.max_price) == (None, None, 0, 3.0)


@pytest.mark.parametrize("text", ["2026-04-15T10:00Z", "2026-04-15T12:00:00+02", "20260415T100000Z", "2026-04-15 10:00:00.000"])
def test_iso_forms_are_one_instant(spark, text):
    got = spark.createDataFrame([(text,)], "t string").select(F.unix_micros(timeparse.parse_instant(F.col("t")))).first()[0]
    assert got == 1_776_247_200_000_000


def test_sessions_split_at_the_gap(spark, scratch):
    start = dt.datetime(2026, 3, 2)
    at = [0, 29.999, 59.999, 4000]  # 29.999 s apart, then exactly 30 s; the last closes the others
    ticks = spark.createDataFrame([("a", 1.0, start + dt.timedelta(seconds=s)) for s in at], "symbol string, price_usd double, event_timestamp timestamp")
    ticks.write.parquet(f"{scratch}/ticks")
    stream = spark.readStream.schema(ticks.schema).parquet(f"{scratch}/ticks")
    got = jobs.trade_bursts(spark, stream, f"{scratch}/out", f"{scratch}/checkpoint").orderBy("session_start").collect()
    assert [r.trades for r in got][:2] == [2, 1]
    assert got[0].session_end == start + dt.timedelta(seconds=59.999)


def test_hour_without_bars_leaves_the_mart(spark, scratch, small_dir):
    from coinlake.sources.tables import Tables

    t = Tables(spark, small_dir)
    start = F.lit("2026-03-10 00:00:00").cast("timestamp")
    later = F.make_dt_interval(hours=F.hour("event_timestamp") % 6, mins=F.minute("event_timestamp"))
    bars = t.minute_bars.where("price_usd > 0").withColumn("event_timestamp", start + later)
    path = f"{scratch}/mart"
    refresh.refresh_price_mart(bars, t.market_snapshots, t.assets, path)
    left = bars.where(F.hour("event_timestamp") != 4)
    after = refresh.refresh_price_mart(left, t.market_snapshots, t.assets, path, as_of=dt.datetime(2026, 3, 10, 5, 30))
    rebuilt = refresh.refresh_price_mart(left, t.market_snapshots, t.assets, f"{scratch}/full")
    assert bars.count() > left.count()
    key = lambda df: sorted(map(str, df.collect()))
    assert key(after) == key(rebuilt)
