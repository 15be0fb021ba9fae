"""Small frames the tests build. Every asset, price and message in them is
made up for the tests."""

import datetime as dt
import json

from coinlake import schemas

ASSETS = [
    ("bitcoin", "BTCUSDT", "BTC"),
    ("ethereum", "ETHUSDT", "ETH"),
    ("solana", "SOLUSDT", "SOL"),
    ("binancecoin", "BNBUSDT", "BNB"),
    ("cardano", "ADAUSDT", "ADA"),
]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def assets(spark, rows=ASSETS):
    return spark.createDataFrame(rows, "coin_id string, pair string, ticker string")


def tick_messages(spark, ticks, start_id=1):
    """Tick messages from (symbol, price, iso time) triples, ids in order."""
    rows = []
    for i, (sym, price, when) in enumerate(ticks):
        value = json.dumps({"symbol": sym, "price_usd": price, "event_timestamp": when})
        rows.append((start_id + i, 0, start_id + i, sym, value, ts("2026-04-15T12:00:00")))
    return spark.createDataFrame(rows, schemas.nullable(schemas.TICK_MESSAGES))


def raw_messages(spark, values, start_id=1):
    rows = [(start_id + i, 0, start_id + i, None, v, ts("2026-04-15T12:00:00")) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.nullable(schemas.TICK_MESSAGES))


def bars(spark, rows):
    """Minute bars from dicts (missing columns are null)."""
    cols = schemas.BAR_COLUMNS
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.nullable(schemas.MINUTE_BARS))


def candles(spark, rows):
    cols = schemas.CANDLE_COLUMNS
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.nullable(schemas.OHLC_CANDLES))


def snapshots(spark, rows):
    cols = schemas.SNAPSHOT_COLUMNS
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows],
                                 schemas.nullable(schemas.MARKET_SNAPSHOTS))


def frames(spark, values, received="2026-04-15T12:00:00"):
    rows = [(i + 1, ts(received), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.nullable(schemas.TRADE_FRAMES))


def approx(a, b, tol=1e-6):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= tol)
