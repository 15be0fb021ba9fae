"""Streaming jobs: watermark behaviour step by step, restarts from the
checkpoint, and agreement with the batch forms."""

import os

from pyspark.sql import functions as F

from coinlake import schemas
from coinlake.streaming import jobs
from tests.helpers import assets, bars, frames, tick_messages, ts


def _tick_stream(spark, folder):
    return spark.readStream.schema(schemas.nullable(schemas.TICK_MESSAGES)).parquet(folder)


def test_watermark_steps(spark, scratch):
    """One file per step, the stream restarted from its checkpoint each time."""
    src, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    steps = [
        [(10, "10:00:20"), (14, "10:00:50")],
        [(20, "10:01:05")],
        [(12, "10:00:10")],  # behind the watermark, but its window is still open
        [(21, "10:01:10")],
        [(99, "10:00:30")],  # its window has been emitted: dropped
        [(22, "10:02:30")],
    ]
    expected_bars = [0, 0, 0, 1, 1, 2]
    seq = 1
    emitted = None
    for i, step in enumerate(steps):
        ticks = [("bitcoin", p, f"2026-04-15T{t}Z") for p, t in step]
        tick_messages(spark, ticks, start_id=seq).write.parquet(f"{src}/step{i}")
        seq += len(step)
        report = os.path.join(scratch, f"report{i}")
        emitted = jobs.stream_minute_bars(spark, _tick_stream(spark, f"{src}/*"), out, ckpt, report=report)
        assert emitted.count() == expected_bars[i], f"after step {i + 1}"
        dropped = spark.read.parquet(report).first().dropped_late
        assert dropped == (1 if i == 4 else 0), f"after step {i + 1}"
    got = {r.window_end: r for r in emitted.collect()}
    first = got[ts("2026-04-15T10:01:00")]
    assert (first.open_price, first.close_price, first.record_count) == (10, 12, 3)
    second = got[ts("2026-04-15T10:02:00")]
    assert (second.open_price, second.close_price, second.record_count) == (20, 21, 2)


def test_landing_restart_neither_loses_nor_repeats(spark, small_dir, scratch):
    src = f"{scratch}/topic"
    msgs = spark.read.parquet(os.path.join(small_dir, "tick_messages.parquet"))
    half = msgs.where(F.col("msg_id") % 2 == 0)
    rest = msgs.where(F.col("msg_id") % 2 == 1)
    half.write.parquet(f"{src}/a")

    def stream():
        return spark.readStream.schema(schemas.nullable(schemas.TICK_MESSAGES)).parquet(f"{src}/*")

    jobs.land_tick_topic(spark, stream(), f"{scratch}/landed", f"{scratch}/ckpt")
    jobs.land_tick_topic(spark, stream(), f"{scratch}/landed", f"{scratch}/ckpt")  # rerun: nothing new
    rest.write.parquet(f"{src}/b")
    landed = jobs.land_tick_topic(spark, stream(), f"{scratch}/landed", f"{scratch}/ckpt")
    assert landed.count() == msgs.count()
    assert landed.select("topic_partition", "topic_offset").distinct().count() == msgs.count()


def test_stream_dedupe_matches_batch_rule(spark, scratch):
    # Made-up frame texts: 'a' repeats within and beyond an hour.
    rows = [(1, "2026-04-15T10:00:00", "a"), (2, "2026-04-15T10:30:00", "a"), (3, "2026-04-15T11:20:00", "a"),
            (4, "2026-04-15T12:30:00", "a"), (5, "2026-04-15T10:00:00", "b"), (6, "2026-04-15T10:00:00", "b")]
    df = spark.createDataFrame([(i, ts(t), v) for i, t, v in rows], schemas.nullable(schemas.TRADE_FRAMES))
    df.write.parquet(f"{scratch}/frames")
    stream = spark.readStream.schema(schemas.nullable(schemas.TRADE_FRAMES)).parquet(f"{scratch}/frames")
    streamed = jobs.stream_dedupe_trades(spark, stream, f"{scratch}/out", f"{scratch}/ckpt")
    batch = jobs.redeliveries_removed(df)
    assert sorted(r.frame_id for r in streamed.collect()) == sorted(r.frame_id for r in batch.collect()) == [1, 4, 5]


def test_latest_prices_serving_table_ignores_late_older_bars(spark, scratch):
    first = bars(spark, [dict(symbol="btc", price_usd=10.0, record_count=1, event_timestamp=ts("2026-04-15T10:05")),
                         dict(symbol="btc", price_usd=12.0, record_count=1, event_timestamp=ts("2026-04-15T10:07"))])
    late = bars(spark, [dict(symbol="btc", price_usd=11.0, record_count=1, event_timestamp=ts("2026-04-15T10:06"))])
    first.write.parquet(f"{scratch}/bars/a")

    def stream():
        return spark.readStream.schema(schemas.nullable(schemas.MINUTE_BARS)).parquet(f"{scratch}/bars/*")

    jobs.stream_latest_prices(spark, stream(), f"{scratch}/out", f"{scratch}/ckpt")
    late.write.parquet(f"{scratch}/bars/b")
    row = jobs.stream_latest_prices(spark, stream(), f"{scratch}/out", f"{scratch}/ckpt").first()
    assert (row.symbol, row.price_usd, row.previous_price, row.direction) == ("BTC", 12.0, 11.0, "up")


def test_bar_streams_over_several_batches(spark, small_dir, scratch):
    """Hourly statistics and quality counts kept by upserts across three
    micro-batches equal the batch computations over all bars."""
    from coinlake.operators import marts, staging
    from coinlake.sources.tables import Tables

    t = Tables(spark, small_dir)
    bars = t.minute_bars
    cuts = ["2026-03-10", "2026-03-20"]
    bars.where(F.col("event_timestamp") < cuts[0]).write.parquet(f"{scratch}/bars/a")
    bars.where((F.col("event_timestamp") >= cuts[0]) & (F.col("event_timestamp") < cuts[1])).write.parquet(
        f"{scratch}/bars/b")
    bars.where(F.col("event_timestamp") >= cuts[1]).write.parquet(f"{scratch}/bars/c")

    def stream():
        return (spark.readStream.schema(schemas.nullable(schemas.MINUTE_BARS)).option("maxFilesPerTrigger", 1)
                .parquet(f"{scratch}/bars/*"))

    hourly = jobs.stream_hourly_volatility(spark, stream(), t.assets, f"{scratch}/hv", f"{scratch}/hv_ckpt")
    expected = marts.hourly_bar_rollup(staging.stg_stream_prices(bars), t.assets)
    assert sorted(hourly.collect()) == sorted(expected.collect())
    counts = jobs.stream_quality_counts(spark, stream(), t.assets, f"{scratch}/qc", f"{scratch}/qc_ckpt")
    assert counts.agg(F.sum("bars")).first()[0] == bars.count()
    assert counts.count() == bars.select(F.upper("symbol")).distinct().count()


def test_minute_vwap_stream_counts_repeats_once_over_restarts(spark, scratch):
    # Made-up trades: (seconds after 10:00, price, quantity).
    def land(name, trades):
        values = [f'{{"data":{{"s":"BTCUSDT","p":"{p}","q":"{q}","T":{1776247200000 + 1000 * s}}}}}' for s, p, q in trades]
        frames(spark, values).coalesce(1).write.parquet(f"{scratch}/in/{name}")

    def run():
        stream = spark.readStream.schema(schemas.nullable(schemas.TRADE_FRAMES)).parquet(f"{scratch}/in/*")
        got = jobs.stream_minute_vwap(spark, stream, assets(spark), f"{scratch}/out", f"{scratch}/ckpt")
        late = spark.read.parquet(f"{scratch}/out/late").agg(F.sum("dropped_late")).first()[0]
        return sorted((r.minute.minute, r.trades, r.base_volume, r.vwap) for r in got.collect()), late

    land("a", [(5, 10, 1), (5, 10, 1), (50, 20, 3), (65, 5, 0)])
    assert run() == ([], 0)
    land("b", [(50, 20, 3), (6, 30, 0), (75, 5, 0)])  # a repeat of the first run, and a trade older than the watermark
    assert run() == ([(0, 3, 4.0, 17.5)], 0)
    land("c", [(7, 99, 9), (50, 20, 3), (131, 1, 1)])  # two too late
    assert run() == ([(0, 3, 4.0, 17.5), (1, 2, 0.0, None)], 2)
    assert run() == ([(0, 3, 4.0, 17.5), (1, 2, 0.0, None)], 2)
