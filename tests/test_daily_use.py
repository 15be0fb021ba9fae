"""Repeated runs: stored tables refreshed from the command line, streams that were
killed while writing, late ticks, and bar files that land later. All rows are made
up for the tests."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from coinlake import __main__ as command
from coinlake import schemas
from coinlake.operators import analytics, snapshots
from coinlake.streaming import jobs, tables
from tests.helpers import assets, bars, tick_messages, ts


def _rows(df):
    return sorted(map(str, df.collect()))


def test_two_refreshes_of_one_table(spark, small_dir, scratch):
    store, out = f"{scratch}/store", f"{scratch}/out"
    assert command.main(["refresh_price_mart", small_dir, "--store", store, "--output", f"{out}/first"]) == 0
    before = {f: os.listdir(f"{store}/mart_crypto_prices/{f}") for f in os.listdir(f"{store}/mart_crypto_prices") if "=" in f}
    assert command.main(["refresh_price_mart", small_dir, "--store", store, "--as-of", "2026-03-29T12:30:00", "--output", f"{out}/second"]) == 0
    after = {f: os.listdir(f"{store}/mart_crypto_prices/{f}") for f in before}
    assert {f[-13:] >= "2026-03-29T10" for f in before if before[f] != after[f]} == {True}
    assert _rows(spark.read.parquet(f"{out}/first")) == _rows(spark.read.parquet(f"{out}/second"))


def test_every_late_tick_counts(spark, scratch):
    stream = lambda: spark.readStream.schema(schemas.nullable(schemas.TICK_MESSAGES)).parquet(f"{scratch}/in/*")
    run = lambda n: jobs.stream_minute_bars(spark, stream(), f"{scratch}/out", f"{scratch}/checkpoint", f"{scratch}/report{n}")
    tick_messages(spark, [("bitcoin", 1, "2026-04-15T10:00:10Z"), ("bitcoin", 2, "2026-04-15T10:05:00Z")]).write.parquet(f"{scratch}/in/a")
    run(0)
    late = [("bitcoin", 3, f"2026-04-15T10:00:{s}Z") for s in range(20, 50)]
    tick_messages(spark, late + [("bitcoin", 4, "2026-04-15T10:05:30Z")], start_id=3).write.parquet(f"{scratch}/in/b")
    got = run(1)
    assert [spark.read.parquet(f"{scratch}/report{n}").first().dropped_late for n in (0, 1)] == [0, 30]
    assert [r.record_count for r in got.collect()] == [1]


STREAMS = {
    "latest prices": lambda spark, stream, out, checkpoint: jobs.stream_latest_prices(spark, stream, out, checkpoint),
    "hourly statistics": lambda spark, stream, out, checkpoint: jobs.stream_hourly_volatility(spark, stream, assets(spark), out, checkpoint),
    "quality counts": lambda spark, stream, out, checkpoint: jobs.stream_quality_counts(spark, stream, assets(spark), out, checkpoint),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_tables_survive_a_kill(spark, scratch, monkeypatch, name):
    """The folder of a batch that was killed while writing doesn't count, and the
    restarted stream ends with the table of a stream that was never stopped."""
    monkeypatch.setattr(tables, "MERGE_EVERY", 2)
    stream = lambda: spark.readStream.schema(schemas.nullable(schemas.MINUTE_BARS)).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")

    def land(i):
        bar = lambda symbol, minute, price: dict(symbol=symbol, price_usd=price, avg_price=price, min_price=price, max_price=price, price_stddev=0.5, record_count=i + 1, event_timestamp=ts(f"2026-04-15T10:{minute:02d}"))
        bars(spark, [bar("bitcoin", 2 * i, 10.0 + i), bar("solana", 30 - i, 5.0)]).coalesce(1).write.parquet(f"{scratch}/in/{i}")

    for i in range(3):
        land(i)
    STREAMS[name](spark, stream(), f"{scratch}/out", f"{scratch}/checkpoint")
    done = {int(f.split("-")[1]) for f in os.listdir(f"{scratch}/out")}
    for kind in ("changes", "all"):
        torn = f"{scratch}/out/{kind}-{max(done) + 1}"
        os.makedirs(f"{torn}/_temporary/0")
        with open(f"{torn}/part-00000.parquet", "w") as f:
            f.write("half a file")
    for i in range(3, 6):
        land(i)
    got = STREAMS[name](spark, stream(), f"{scratch}/out", f"{scratch}/checkpoint")
    whole = STREAMS[name](spark, stream(), f"{scratch}/out2", f"{scratch}/checkpoint2")
    assert _rows(got) == _rows(whole) and got.count() == 2


def test_bar_files_load_once_and_keep_unreadable_lines(spark, scratch):
    line = '{"symbol":"bitcoin","price_usd":%d,"event_timestamp":"2026-04-15T10:0%d:00Z"}\n'
    os.makedirs(f"{scratch}/in/2026/04")

    def land(name, text):
        with open(f"{scratch}/in/2026/04/{name}.json", "w") as f:
            f.write(text)

    def run():
        command.main(["load_bar_files", f"{scratch}/in", "--store", f"{scratch}/store", "--output", f"{scratch}/result"])
        return sorted(r.price_usd for r in spark.read.parquet(f"{scratch}/result").collect())

    land("a", line % (1, 1) + '{"symbol":"bitc\n' + '{"symbol":"solana"}\n')
    assert run() == [1]
    assert run() == [1]
    land("b", line % (2, 2))
    assert run() == [1, 2]
    rejects = [r.value for r in spark.read.text(f"{scratch}/store/loaded_bars_rejects/*").collect()]
    assert len(rejects) == 2 and any('{\\"symbol\\":\\"bitc' in r for r in rejects)


def test_a_day_loaded_again_replaces_its_versions(spark):
    schema = "symbol string, snapshot_date date, name string, rank long, market_cap double"
    day = lambda d, rank: spark.createDataFrame([("BTC", dt.date(2026, 3, d), "Bitcoin", rank, 1e9)], schema)
    history = snapshots.snapshot_versions(day(2, 1))
    for d, rank in [(3, 2), (3, 3), (4, 3)]:
        history = snapshots.merge_day_into_versions(history, day(d, rank))
    got = [(r.valid_from.day, r.valid_to and r.valid_to.day, r.rank) for r in history.orderBy("valid_from").collect()]
    assert got == [(2, 3, 1), (3, None, 3)]


def _hourly(spark, prices):
    start = dt.datetime(2026, 3, 2)
    rows = [(s, start + dt.timedelta(hours=h), 1, p) for s, series in prices.items() for h, p in enumerate(series)]
    return spark.createDataFrame(rows, "symbol string, event_timestamp timestamp, record_count long, price_usd double")


def test_constant_returns_have_no_correlation(spark):
    swing = [100.0 + 7 * math.sin(h) for h in range(40)]
    staged = _hourly(spark, {"A": [2.0**h * 1.1 for h in range(40)], "B": swing, "C": [2 * p for p in swing]})
    got = {(r.symbol_a, r.symbol_b): r.correlation for r in analytics.return_correlations(staged).collect()}
    assert got[("A", "B")] is None and got[("A", "C")] is None
    assert got[("B", "C")] == pytest.approx(1)


def test_ewma_over_several_weeks(spark):
    prices = [100.0 + 7 * math.sin(h * h) for h in range(500)]
    v, expected = None, []
    for a, b in zip(prices, prices[1:]):
        r = math.log(b / a) ** 2
        v = r if v is None else 0.94 * v + 0.06 * r
        expected.append(math.sqrt(v))
    got = analytics.ewma_volatility(_hourly(spark, {"A": prices})).orderBy("window_hour").select(F.col("ewma_vol")).collect()
    assert [r[0] for r in got] == pytest.approx(expected, rel=1e-10)
