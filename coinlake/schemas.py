"""Explicit table schemas. Tables are always read and created with these,
never with inferred schemas."""

from pyspark.sql import types as T

_S, _D, _L, _TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# One-minute bars as landed by the stream (the raw ``minute_bars`` table).
MINUTE_BARS = _struct(
    ("symbol", _S, False),
    ("price_usd", _D, False),
    ("avg_price", _D, True),
    ("min_price", _D, True),
    ("max_price", _D, True),
    ("price_stddev", _D, True),
    ("open_price", _D, True),
    ("close_price", _D, True),
    ("record_count", _L, True),
    ("window_start", _TS, True),
    ("window_end", _TS, True),
    ("event_timestamp", _TS, False),
)
BAR_COLUMNS = [f.name for f in MINUTE_BARS.fields]
BAR_REQUIRED = [f.name for f in MINUTE_BARS.fields if not f.nullable]

# Daily market snapshots as loaded (the raw ``market_snapshots`` table).
MARKET_SNAPSHOTS = _struct(
    ("symbol", _S, False),
    ("name", _S, True),
    ("price_usd", _D, True),
    ("market_cap", _D, True),
    ("volume_24h", _D, True),
    ("price_change", _D, True),
    ("rank", _L, True),
    ("fdv", _D, True),
    ("snapshot_date", _S, False),
    ("ingested_at", _S, True),
)
SNAPSHOT_COLUMNS = [f.name for f in MARKET_SNAPSHOTS.fields]

# Half-hour candles as loaded (the raw ``ohlc_candles`` table).
OHLC_CANDLES = _struct(
    ("symbol", _S, False),
    ("candle_time", _S, False),
    ("open", _D, True),
    ("high", _D, True),
    ("low", _D, True),
    ("close", _D, True),
    ("snapshot_date", _S, False),
    ("ingested_at", _S, True),
)
CANDLE_COLUMNS = [f.name for f in OHLC_CANDLES.fields]

ASSETS = _struct(("coin_id", _S, False), ("pair", _S, True), ("ticker", _S, False))

TRADE_FRAMES = _struct(
    ("frame_id", _L, False), ("received_at", _TS, False), ("value", _S, False)
)

TICK_MESSAGES = _struct(
    ("msg_id", _L, False),
    ("topic_partition", T.IntegerType(), False),
    ("topic_offset", _L, False),
    ("msg_key", _S, True),
    ("value", _S, False),
    ("published_at", _TS, False),
)

MARKET_RESPONSES = _struct(
    ("response_id", _L, False),
    ("snapshot_date", _S, False),
    ("fetched_at", _TS, False),
    ("http_status", T.IntegerType(), False),
    ("body", _S, True),
)

CANDLE_RESPONSES = _struct(
    ("response_id", _L, False),
    ("coin_id", _S, False),
    ("snapshot_date", _S, False),
    ("fetched_at", _TS, False),
    ("http_status", T.IntegerType(), False),
    ("body", _S, True),
)

TABLES = {
    "minute_bars": MINUTE_BARS,
    "market_snapshots": MARKET_SNAPSHOTS,
    "ohlc_candles": OHLC_CANDLES,
    "assets": ASSETS,
    "trade_frames": TRADE_FRAMES,
    "tick_messages": TICK_MESSAGES,
    "market_responses": MARKET_RESPONSES,
    "candle_responses": CANDLE_RESPONSES,
}


def nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every field nullable, as file readers deliver it."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
