"""Stored tables: incremental mart refresh, upserts and the version history."""

from pyspark.sql import functions as F

from coinlake.operators import snapshots, staging
from coinlake.plans import refresh, upserts
from coinlake.sources.tables import Tables
from tests.helpers import assets, bars, ts
from tests.helpers import snapshots as snaps


def _bar(sym, when, price):
    t = ts(when)
    return dict(symbol=sym, price_usd=price, avg_price=price, min_price=price, max_price=price, price_stddev=0.0,
                open_price=price, close_price=price, record_count=1, window_start=t, window_end=t, event_timestamp=t)


def test_aligned_refresh_keeps_whole_hours(spark, scratch):
    path = f"{scratch}/mart"
    a = assets(spark)
    snap = snaps(spark, [dict(symbol="BTC", price_usd=1.0, market_cap=1.0, snapshot_date="2026-04-15")])
    first = bars(spark, [_bar("bitcoin", "2026-04-15T09:30", 1.0), _bar("bitcoin", "2026-04-15T10:10", 2.0),
                         _bar("bitcoin", "2026-04-15T10:40", 3.0)])
    refresh.refresh_price_mart(first, snap, a, path)
    # A later run with as_of 12:30 and a 2-hour lookback rebuilds hour 10 onward
    # from all of its bars, so the 10:10 bar survives; hour 09 is not touched.
    later = first.unionByName(bars(spark, [_bar("bitcoin", "2026-04-15T12:05", 4.0)]))
    stored = refresh.refresh_price_mart(later, snap, a, path, as_of="2026-04-15 12:30:00")
    times = sorted(r.event_timestamp for r in stored.collect())
    assert times == [ts("2026-04-15T09:30"), ts("2026-04-15T10:10"), ts("2026-04-15T10:40"), ts("2026-04-15T12:05")]


def test_refresh_leaves_older_partitions_untouched(spark, scratch):
    path = f"{scratch}/mart"
    a = assets(spark)
    snap = snaps(spark, [dict(symbol="BTC", price_usd=1.0, market_cap=1.0, snapshot_date="2026-04-15")])
    refresh.refresh_price_mart(bars(spark, [_bar("bitcoin", "2026-04-15T05:00", 1.0)]), snap, a, path)
    # The old bar is gone from the input, but its partition is outside the lookback.
    stored = refresh.refresh_price_mart(bars(spark, [_bar("bitcoin", "2026-04-15T12:00", 2.0)]), snap, a, path,
                                        as_of="2026-04-15 12:30:00")
    assert sorted(r.price_usd for r in stored.collect()) == [1.0, 2.0]


def test_incremental_equals_full_on_unchanged_inputs(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    last = t.minute_bars.agg(F.max("event_timestamp")).first()[0]
    as_of = last.strftime("%Y-%m-%d %H:%M:%S")
    full = sorted(refresh.refresh_volatility_mart(t.minute_bars, t.ohlc_candles, t.assets, f"{scratch}/v").collect())
    incr = refresh.refresh_volatility_mart(t.minute_bars, t.ohlc_candles, t.assets, f"{scratch}/v", as_of=as_of)
    assert full == sorted(incr.collect())
    p_full = refresh.refresh_price_mart(t.minute_bars, t.market_snapshots, t.assets, f"{scratch}/p")
    rows_full = sorted(p_full.collect())
    p_incr = refresh.refresh_price_mart(t.minute_bars, t.market_snapshots, t.assets, f"{scratch}/p", as_of=as_of)
    assert rows_full == sorted(p_incr.collect())


def test_incremental_refresh_prunes_partitions(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    refresh.refresh_price_mart(t.minute_bars, t.market_snapshots, t.assets, f"{scratch}/p")
    stored = spark.read.parquet(f"{scratch}/p").where(F.col("hour_partition") >= "2026-03-20T00")
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "hour_partition" in plan


def test_snapshot_upsert_in_batches(spark, small_dir, scratch):
    raw = Tables(spark, small_dir).market_snapshots
    dates = sorted(r[0] for r in raw.select("snapshot_date").distinct().collect())
    mid = dates[len(dates) // 2]
    later, earlier = raw.where(F.col("snapshot_date") >= mid), raw.where(F.col("snapshot_date") < mid)
    path = f"{scratch}/dedup"
    upserts.upsert_snapshots(spark, later, path)
    upserts.upsert_snapshots(spark, earlier, path)
    once = sorted(upserts.upsert_snapshots(spark, raw, path).collect())  # merging again changes nothing
    expected = sorted(snapshots.merge_market_snapshots(raw).collect())
    assert once == expected


def test_version_history_merged_day_by_day(spark, small_dir):
    t = Tables(spark, small_dir)
    daily = snapshots.daily_prices(snapshots.merge_market_snapshots(t.market_snapshots), t.assets)
    full = sorted(snapshots.snapshot_versions(daily).collect())
    days = sorted(r[0] for r in daily.select("snapshot_date").distinct().collect())
    history = snapshots.snapshot_versions(daily.where(F.col("snapshot_date") == days[0]))
    for d in days[1:]:
        history = snapshots.merge_day_into_versions(history, daily.where(F.col("snapshot_date") == d))
        history = history.checkpoint()
    assert sorted(history.collect()) == full


def test_stored_history_maintained_day_by_day(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    daily = snapshots.daily_prices(snapshots.merge_market_snapshots(t.market_snapshots), t.assets)
    days = sorted(r[0] for r in daily.select("snapshot_date").distinct().collect())
    stored = None
    for d in days:
        stored = upserts.maintain_versions(spark, daily.where(F.col("snapshot_date") == d), f"{scratch}/history")
    assert sorted(stored.collect()) == sorted(snapshots.snapshot_versions(daily).collect())


def test_staging_keeps_repeats(spark):
    rows = [_bar("bitcoin", "2026-04-15T10:00", 1.0)] * 2
    assert staging.stg_stream_prices(bars(spark, rows)).count() == 2


def test_literal_price_mart_joins_labels_as_they_are(spark, scratch):
    a = assets(spark)
    snap = snaps(spark, [dict(symbol="BTC", price_usd=1.0, market_cap=2e9, snapshot_date="2026-04-15")])
    b = bars(spark, [_bar("bitcoin", "2026-04-15T10:00", 1.0), _bar("btc", "2026-04-15T10:01", 1.0)])
    canonical = {r.symbol: r.market_cap for r in refresh.refresh_price_mart(b, snap, a, f"{scratch}/c").collect()}
    literal = {r.symbol: r.market_cap for r in
               refresh.refresh_price_mart(b, snap, a, f"{scratch}/l", symbol_match="literal").collect()}
    assert canonical == {"BITCOIN": 2e9, "BTC": 2e9}
    assert literal == {"BITCOIN": None, "BTC": 2e9}


def test_hour_split_over_several_files(spark, small_dir, scratch):
    import glob

    from coinlake.sources.sinks import write_hour_partitioned

    staged = staging.stg_stream_prices(Tables(spark, small_dir).minute_bars)
    write_hour_partitioned(staged, f"{scratch}/one", "event_timestamp", "hp", replace_all=True)
    write_hour_partitioned(staged, f"{scratch}/two", "event_timestamp", "hp", replace_all=True, files_per_hour=2)
    one = spark.read.parquet(f"{scratch}/one").drop("hp")
    two = spark.read.parquet(f"{scratch}/two").drop("hp")
    assert sorted(one.collect()) == sorted(two.collect())
    per_hour_one = max(len(glob.glob(d + "/*.parquet")) for d in glob.glob(f"{scratch}/one/hp=*"))
    assert per_hour_one == 1
    assert max(len(glob.glob(d + "/*.parquet")) for d in glob.glob(f"{scratch}/two/hp=*")) <= 2
