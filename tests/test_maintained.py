"""Tables replaced as a whole: repaired bars, the snapshot history, the
dashboard, and the comparison of landed with loaded rows. All values are made
up for the tests."""

import datetime as dt
import json
import random

import pytest

from coinlake import schemas
from coinlake.operators import completeness, snapshots
from coinlake.plans import maintained
from coinlake.sources.versions import current_version, replace_version
from tests import helpers as h

MINUTE = dt.datetime(2026, 3, 2, 10, 1)


def _bar(symbol, price, count, **more):
    return {"symbol": symbol, "price_usd": price, "record_count": count, "event_timestamp": MINUTE, **more}


def test_an_unfinished_version_is_never_seen(spark, scratch):
    assert current_version(spark, scratch) == (0, None)
    kept = replace_version(spark, scratch, lambda folder: spark.range(3).write.parquet(f"{folder}/t"))

    def stopped(folder):
        spark.range(9).write.parquet(f"{folder}/t")
        raise RuntimeError("stopped before the end")

    with pytest.raises(RuntimeError):
        replace_version(spark, scratch, stopped)
    assert current_version(spark, scratch) == (1, kept) and spark.read.parquet(f"{kept}/t").count() == 3


def test_history_is_the_same_in_any_order_of_batches(spark, scratch):
    rng, rows = random.Random(3), []
    for load in range(60):
        day = rng.randrange(1, 9)
        rows.append({
            "symbol": rng.choice(["BTC", "BITCOIN", "eth"]), "name": rng.choice(["A", "A", "B", None]), "price_usd": rng.choice([1.0, 1.0, 1.0, 0.0]),
            "market_cap": rng.choice([1e8, 1e10, None]), "rank": rng.choice([0, 1]), "snapshot_date": f"2026-03-0{day}", "ingested_at": f"2026-03-10T00:00:{load:02d}",
        })
    rng.shuffle(rows)
    assets, taken = h.assets(spark), []
    # One batch comes twice, and the last one is empty.
    for batch in (rows[:25], rows[25:40], rows[25:40], rows[40:], []):
        taken += batch
        got = maintained.add_to_snapshot_history(spark, h.snapshots(spark, batch), assets, scratch)
        merged = snapshots.merge_market_snapshots(h.snapshots(spark, taken))
        full = snapshots.snapshot_versions(snapshots.daily_prices(merged, assets))
        assert sorted(map(str, got.collect())) == sorted(map(str, full.collect()))


def test_each_state_of_a_load_is_told(spark):
    def body(*ids):
        return json.dumps([{"id": i, "symbol": i[:3], "current_price": 1} for i in ids])

    landed = {"2026-03-01": ["bitcoin"], "2026-03-02": ["bitcoin", "ethereum"], "2026-03-03": ["bitcoin"]}
    when = h.ts("2026-03-05T00:00:00")
    markets = spark.createDataFrame([(i, d, when, 200, body(*ids)) for i, (d, ids) in enumerate(landed.items())], schemas.nullable(schemas.MARKET_RESPONSES))
    none = spark.createDataFrame([], schemas.nullable(schemas.CANDLE_RESPONSES))
    loaded = [("BITCOIN", "2026-03-01"), ("BITCOIN", "2026-03-01"), ("BITCOIN", "2026-03-02"), ("BITCOIN", "2026-03-04")]
    snaps = h.snapshots(spark, [{"symbol": s, "snapshot_date": d} for s, d in loaded])
    assets = spark.createDataFrame([("bitcoin", "BITUSDT", "BIT"), ("ethereum", "ETHUSDT", "ETH")], "coin_id string, pair string, ticker string")
    report = completeness.load_completeness(markets, none, snaps, h.candles(spark, []), assets)
    assert sorted(tuple(r) for r in report.collect()) == [
        ("markets", "2026-03-01", 1, 2, 0, "complete"), ("markets", "2026-03-02", 2, 1, 1, "partial"),
        ("markets", "2026-03-03", 1, 0, 1, "not_loaded"), ("markets", "2026-03-04", 0, 1, 0, "not_landed")]
