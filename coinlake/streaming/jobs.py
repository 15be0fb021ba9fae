"""The streaming jobs. Each takes its input stream(s) and output locations
(``out`` for data, ``checkpoint`` for progress), runs until the available
input is processed, and can be restarted from its checkpoint without losing
or repeating rows."""

from __future__ import annotations

import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from coinlake import schemas
from coinlake.functions.numeric import exact_mean, round_half_away, safe_ratio
from coinlake.functions.symbols import asset_aliases, canonical_symbols
from coinlake.operators import marts, staging, ticks, trades
from coinlake.operators.marts import HOURLY_COLUMNS
from coinlake.operators.reports import direction
from coinlake.sources.sinks import writer_tasks
from coinlake.streaming.runner import drain, rows_in_windows
from coinlake.streaming.tables import StreamTable, newest_by_count

# Delay after which an event-time window is final.
TICK_WATERMARK = "10 seconds"
# Tasks that share the rows of one hour folder in a micro-batch.
WRITERS_PER_HOUR = 4

log = logging.getLogger(__name__)


def _hour_folders(df: DataFrame, ts: str) -> DataFrame:
    return (
        df.withColumn("year", F.date_format(ts, "yyyy"))
        .withColumn("month", F.date_format(ts, "MM"))
        .withColumn("day", F.date_format(ts, "dd"))
        .withColumn("hour", F.date_format(ts, "HH"))
    )


def _writer(*cols: str):
    """Deals the rows of one folder to ``WRITERS_PER_HOUR`` tasks."""
    return F.pmod(F.xxhash64(*cols), F.lit(WRITERS_PER_HOUR))


def _tick_windows(messages: DataFrame, size: str, slide: str | None = None):
    valid = ticks.valid_ticks(messages).observe("ticks", F.count(F.lit(1)).alias("n"))
    valid = valid.withWatermark("event_timestamp", TICK_WATERMARK)
    win = F.window("event_timestamp", size, slide) if slide else F.window("event_timestamp", size)
    return valid.groupBy("symbol", win.alias("w"))


# ---------------------------------------------------------------- tick streams
def stream_minute_bars(spark: SparkSession, messages: DataFrame, out: str, checkpoint: str,
                       report: str | None = None, every: str | None = None) -> DataFrame:
    """Final one-minute bars from a tick stream under a 10-second watermark,
    appended as JSON lines in ``year/month/day/hour`` folders of the window
    end. A tick whose window was already emitted is dropped and counted: each
    run appends its input and late-dropped tick counts to ``report`` (a
    Parquet table) when given, and logs them. With ``every`` the stream runs on
    and looks for new ticks at that interval."""
    open_before = rows_in_windows(spark, checkpoint)
    agg = _tick_windows(messages, "1 minute").agg(
        F.avg("price_usd").alias("avg_price"), F.min("price_usd").alias("min_price"),
        F.max("price_usd").alias("max_price"), F.stddev_pop("price_usd").alias("price_stddev"),
        F.min_by("price_usd", "msg_id").alias("open_price"), F.max_by("price_usd", "msg_id").alias("close_price"),
        F.count(F.lit(1)).alias("record_count"),
    )
    # A few writers per hour folder: without the exchange every state
    # partition would write its own file into every hour it holds.
    bars = ticks.bar_format(agg).observe("in_bars", F.sum("record_count").alias("n"))
    bars = _hour_folders(bars, "window_end").repartition("year", "month", "day", "hour", _writer("symbol"))
    stats = drain(
        bars.writeStream.format("json").outputMode("append").partitionBy("year", "month", "day", "hour")
        .option("path", out), checkpoint, every,
    )
    # Ticks that are neither in bars nor in open windows came too late.
    late = stats.get("ticks", 0) + open_before - stats.get("in_bars", 0) - rows_in_windows(spark, checkpoint)
    log.info("%d of %d ticks came too late for their bar", late, stats.get("ticks", 0))
    if report:
        spark.createDataFrame(
            [(stats["input_rows"], late)], "input_rows long, dropped_late long"
        ).withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(report)
    return spark.read.schema(schemas.nullable(schemas.MINUTE_BARS)).json(out).select(*ticks.BAR_COLUMNS)


def sliding_avg_prices(spark: SparkSession, messages: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Five-minute average tick price per symbol, sliding every minute."""
    agg = _tick_windows(messages, "5 minutes", "1 minute").agg(
        F.avg("price_usd").alias("avg_price"), F.count(F.lit(1)).alias("tick_count")
    ).select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "avg_price", "tick_count")
    drain(agg.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    return spark.read.parquet(out)


def stream_half_hour_candles(spark: SparkSession, messages: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Half-hour OHLC candles per symbol from the tick stream (open and close
    by message order, prices unrounded)."""
    agg = _tick_windows(messages, "30 minutes").agg(
        F.min_by("price_usd", "msg_id").alias("open"), F.max("price_usd").alias("high"),
        F.min("price_usd").alias("low"), F.max_by("price_usd", "msg_id").alias("close"),
        F.count(F.lit(1)).alias("tick_count"),
    ).select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "open", "high", "low", "close", "tick_count")
    drain(agg.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    return spark.read.parquet(out)


def trade_bursts(spark: SparkSession, tick_stream: DataFrame, out: str, checkpoint: str,
                 gap_seconds: int = 30) -> DataFrame:
    """Event-time trading sessions per symbol from a tick stream: each tick
    comes less than ``gap_seconds`` after the one before it."""
    # Spark joins ticks that are exactly the gap apart, so it gets a
    # microsecond less, which the end of the session gets back.
    gap = f"{gap_seconds * 1_000_000 - 1} microseconds"
    end = F.timestamp_micros(F.unix_micros("s.end") + 1)
    sessions = (
        tick_stream.withWatermark("event_timestamp", TICK_WATERMARK)
        .groupBy("symbol", F.session_window("event_timestamp", gap).alias("s"))
        .agg(F.count(F.lit(1)).alias("trades"), F.min("price_usd").alias("min_price"),
             F.max("price_usd").alias("max_price"))
        .select("symbol", F.col("s.start").alias("session_start"), end.alias("session_end"),
                "trades", "min_price", "max_price")
    )
    drain(sessions.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    return spark.read.parquet(out)


def stream_minute_vwap(spark: SparkSession, frames: DataFrame, assets: DataFrame, out: str, checkpoint: str,
                       every: str | None = None) -> DataFrame:
    """Final volume-weighted price and volume per coin and minute from a stream
    of trade frames, equal to ``trades.minute_vwap`` on closed minutes.

    The state holds each different frame text of the open minutes, by its hash,
    so a repeat counts once however late it comes. All frames of a minute leave
    the state in one micro-batch, which adds them up and writes them to a folder
    of its own; a retried batch replaces it. Frames that come after their minute
    was written are dropped, logged and added to ``out/late``."""
    volumes = trades.traded_volumes(frames, assets).observe("frames", F.count(F.lit(1)).alias("n"))
    window = F.window("traded_at", "1 minute").alias("w")
    different = volumes.withWatermark("traded_at", TICK_WATERMARK).groupBy("symbol", window, F.md5("value").alias("text")).agg(
        F.first("price").alias("price"), F.first("quantity").alias("quantity"), F.count(F.lit(1)).alias("copies")
    )
    closed = different.observe("closed", F.sum("copies").alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        minutes = trades.volume_weighted(batch.withColumn("minute", F.col("w.start")))
        minutes.write.mode("overwrite").parquet(f"{out}/minutes/batch={batch_id}")

    open_before = rows_in_windows(spark, checkpoint)
    stats = drain(closed.writeStream.outputMode("append").foreachBatch(write), checkpoint, every)
    late = stats.get("frames", 0) + open_before - stats.get("closed", 0) - rows_in_windows(spark, checkpoint)
    log.info("%d of %d frames came too late for their minute", late, stats.get("frames", 0))
    run = spark.createDataFrame([(stats["input_rows"], late)], "input_rows long, dropped_late long")
    run.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(f"{out}/late")
    schema = "symbol string, minute timestamp, trades long, base_volume double, quote_volume double, vwap double"
    return spark.read.schema(schema).parquet(f"{out}/minutes/batch=*")


def land_tick_topic(spark: SparkSession, messages: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Land topic messages byte for byte with partition and offset into a raw
    table partitioned by publish date. The file sink's commit log and the
    checkpointed source offsets make each message land exactly once."""
    landed = messages.select(
        "topic_partition", "topic_offset", "msg_key", "value", "published_at",
        F.to_date("published_at").alias("published_date"),
    )
    drain(landed.writeStream.format("parquet").outputMode("append").partitionBy("published_date")
          .option("path", out), checkpoint)
    return spark.read.parquet(out).select("topic_partition", "topic_offset", "msg_key", "value", "published_at")


def publish_ticks(spark: SparkSession, frames: DataFrame, assets: DataFrame, out: str, checkpoint: str,
                  now=None, kafka_servers: str | None = None, topic: str | None = None,
                  every: str | None = None) -> DataFrame:
    """Landed trade frames, streamed, published as keyed JSON ticks.

    Each micro-batch is parsed once; usable frames become ``key``/``value``
    ticks (keyed by symbol) and dropped frames are counted by reason. With
    ``kafka_servers`` and ``topic`` the ticks go to that topic; otherwise to
    ``out/ticks``. Counts go to ``out/drop_counts``. A batch writes folders
    named by its id and replaces them when retried, so a restart from the
    checkpoint neither loses nor repeats ticks; a topic gets a retried batch
    again. With ``every`` the stream runs on. Returns the published ticks when
    they were written to folders."""
    from coinlake.operators import trades

    def publish(batch: DataFrame, batch_id: int) -> None:
        parsed = trades.parse_trade_frames(batch, assets).persist()
        ticks_df = trades.ticks_from_parsed(parsed, now)
        if kafka_servers and topic:
            (ticks_df.select("key", "value").write.format("kafka")
             .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save())
        else:
            ticks_df.write.mode("overwrite").parquet(f"{out}/ticks/batch={batch_id}")
        (parsed.where(F.col("reason").isNotNull()).groupBy("reason").count()
         .write.mode("overwrite").parquet(f"{out}/drop_counts/batch={batch_id}"))
        parsed.unpersist()

    drain(frames.writeStream.foreachBatch(publish), checkpoint, every)
    if kafka_servers and topic:
        return spark.createDataFrame([], "seq long, symbol string, price_usd double, event_timestamp timestamp, "
                                         "key string, value string")
    return spark.read.parquet(f"{out}/ticks").select("seq", "symbol", "price_usd", "event_timestamp", "key", "value")


# ---------------------------------------------------------------- bar streams
def load_bar_files(spark: SparkSession, json_root: str, out: str, rejects: str, checkpoint: str) -> DataFrame:
    """Load landed bar JSON-lines files (any folder depth under
    ``json_root``) into the hour-partitioned bars table, under the fixed bar
    schema. Lines missing a required column go to ``rejects``, unreadable ones
    with their text in ``_corrupt_record``. The file source's checkpoint
    remembers loaded files, so a rerun adds only new ones."""
    lines = (
        spark.readStream.schema(schemas.nullable(schemas.MINUTE_BARS).add("_corrupt_record", "string"))
        .option("recursiveFileLookup", "true")
        .json(json_root)
    )
    required = " AND ".join(f"`{c}` IS NOT NULL" for c in schemas.BAR_REQUIRED)

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("__ok", F.expr(required)).persist()
        good = batch.where("__ok").drop("__ok", "_corrupt_record").withColumn(
            "hour_partition", F.date_format(F.date_trunc("hour", "event_timestamp"), "yyyy-MM-dd'T'HH")
        )
        # Each micro-batch writes its own folder, replaced on re-execution,
        # so a retried batch never duplicates rows.
        (good.repartition(writer_tasks(good), "hour_partition", _writer("symbol")).sortWithinPartitions("hour_partition", "symbol")
         .write.mode("overwrite").partitionBy("hour_partition").parquet(f"{out}/batch={batch_id}"))
        batch.where(~F.col("__ok")).drop("__ok").write.mode("overwrite").json(f"{rejects}/batch={batch_id}")
        batch.unpersist()

    drain(lines.writeStream.foreachBatch(load), checkpoint)
    return spark.read.schema(schemas.nullable(schemas.MINUTE_BARS)).parquet(out).select(*schemas.BAR_COLUMNS)


def _two_newest(rows: DataFrame) -> DataFrame:
    """Per symbol, its two newest event times with their best bar."""
    per_time = rows.groupBy("symbol", "event_timestamp").agg(F.max("best").alias("best"))
    newest = Window.partitionBy("symbol").orderBy(F.col("event_timestamp").desc())
    return per_time.withColumn("__n", F.row_number().over(newest)).where("__n <= 2").drop("__n")


def stream_latest_prices(spark: SparkSession, bars: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Serving table of each symbol's latest bar price and direction. It keeps
    the two newest event times per symbol with their representative bar (most
    ticks, then highest price); a late bar can still become the previous price
    but never displaces a newer latest one."""
    best = F.struct("record_count", "price_usd").alias("best")
    staged = staging.stg_stream_prices(bars).select("symbol", "event_timestamp", best)
    table = StreamTable(spark, out, staged.schema, _two_newest)
    drain(staged.writeStream.foreachBatch(table.write), checkpoint)
    row = F.struct("event_timestamp", "best")
    both = table.read().groupBy("symbol").agg(F.max(row).alias("last"), F.min(row).alias("first"), F.count("*").alias("n"))
    price, previous = F.col("last.best.price_usd"), F.when(F.col("n") > 1, F.col("first.best.price_usd"))
    return both.select(
        "symbol", "last.event_timestamp", price.alias("price_usd"), previous.alias("previous_price"),
        direction(price, previous).alias("direction"),
    )


def stream_hourly_volatility(spark: SparkSession, bars: DataFrame, assets: DataFrame, out: str,
                             checkpoint: str, delay: str = "2 hours") -> DataFrame:
    """Hourly bar statistics per canonical symbol, kept current in a stored
    table: update-mode aggregation with a watermark (state for hours behind
    it is dropped), each micro-batch adding the hours it changed."""
    staged = canonical_symbols(staging.stg_stream_prices(bars), assets)
    agg = (
        staged.withWatermark("event_timestamp", delay)
        .groupBy("symbol", F.window("event_timestamp", "1 hour").alias("w"))
        .agg(exact_mean(F.col("price_stddev")).alias("avg_price_stddev"), F.count(F.lit(1)).alias("window_count"),
             exact_mean(F.col("avg_price")).alias("hourly_avg_price"), F.min("min_price").alias("hourly_low"),
             F.max("max_price").alias("hourly_high"))
    )

    rng = F.col("hourly_high") - F.col("hourly_low")
    rows = agg.select(
        "symbol", F.col("w.start").alias("window_hour"), "avg_price_stddev", rng.alias("hourly_range"),
        round_half_away(safe_ratio(rng, F.col("hourly_avg_price")) * 100, 4).alias("hourly_range_pct"),
        "window_count", "hourly_avg_price", "hourly_low", "hourly_high",
    )
    table = StreamTable(spark, out, rows.schema, newest_by_count(["symbol", "window_hour"], "window_count"))
    drain(rows.writeStream.outputMode("update").foreachBatch(table.write), checkpoint)
    return table.read().select(*HOURLY_COLUMNS)


def stream_enriched_bars(spark: SparkSession, bars: DataFrame, latest: DataFrame, assets: DataFrame, out: str,
                         checkpoint: str) -> DataFrame:
    """Price-mart rows from the bar stream: each staged bar left-joined to
    the latest snapshot per asset (a static table for the run), appended to
    the hour-partitioned price mart."""
    rows = marts.price_mart(staging.stg_stream_prices(bars), latest, assets).withColumn(
        "hour_partition", F.date_format(F.date_trunc("hour", "event_timestamp"), "yyyy-MM-dd'T'HH")
    ).repartition("hour_partition", _writer("symbol", "event_timestamp"))
    drain(rows.writeStream.format("parquet").outputMode("append").partitionBy("hour_partition")
          .option("path", out), checkpoint)
    return spark.read.parquet(out).select(*marts.PRICE_MART_COLUMNS)


def stream_quality_counts(spark: SparkSession, bars: DataFrame, assets: DataFrame, out: str,
                          checkpoint: str) -> DataFrame:
    """Running per-symbol quality counts over the raw bar stream, kept current
    in a monitoring table."""
    names = (asset_aliases(assets).where(F.col("alias") == F.col("canonical"))
                              .select(F.col("alias").alias("__u"), F.lit(True).alias("__known")))
    lo, hi = 0.001, 10_000_000.0

    def out_of(c, a, b):
        col = F.col(c)
        return F.coalesce(F.isnan(col) | (col < a) | (col > b), F.lit(False))

    rows = bars.withColumn("symbol", F.upper("symbol")).join(names, F.col("symbol") == F.col("__u"), "left")
    range_fail = (
        out_of("price_usd", lo, hi) | out_of("avg_price", lo, hi) | out_of("min_price", lo, hi)
        | out_of("max_price", lo, hi) | out_of("price_stddev", 0, 50_000)
        | F.coalesce((F.col("record_count") < 1) | (F.col("record_count") > 20_000), F.lit(False))
    )
    agg = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("avg_price").isNull() | F.col("min_price").isNull() | F.col("max_price").isNull()).alias(
            "null_failures"),
        F.count_if(range_fail).alias("range_failures"),
        F.count_if(F.col("__known").isNull()).alias("unknown_symbol"),
    )

    table = StreamTable(spark, out, agg.schema, newest_by_count(["symbol"], "bars"))
    drain(agg.writeStream.outputMode("update").foreachBatch(table.write), checkpoint)
    return table.read()


# ---------------------------------------------------------------- trade frames
_DEDUPE_OUT = "frame_id long, received_at timestamp, value string"
_DEDUPE_STATE = "seen map<string,timestamp>"


def stream_dedupe_trades(spark: SparkSession, frames: DataFrame, out: str, checkpoint: str,
                         memory: str = "1 hour", buckets: int | None = None) -> DataFrame:
    """First deliveries of the live frame feed: a frame is dropped when an
    earlier-arriving frame with identical text arrived at most ``memory``
    before it.

    Texts are spread over ``buckets`` state groups by hash (default 16 per
    shuffle partition, at least 256); each group keeps the last arrival time
    of every text it saw within the memory, and one vectorised call per
    group and micro-batch decides its rows. Entries are dropped once the
    arrival-time watermark is ``memory`` past them, so all state together
    holds about one hour of distinct texts, spread thinly over the groups.
    The bucket count is fixed by the first run's checkpoint."""
    horizon = pd.Timedelta(memory)
    if buckets is None:
        buckets = max(256, 16 * int(spark.conf.get("spark.sql.shuffle.partitions", "200")))

    def step(key, pdfs, state):
        seen = dict(state.get[0]) if state.exists and state.get[0] is not None else {}
        if state.hasTimedOut:
            seen = {}
        batch = pd.concat(list(pdfs), ignore_index=True)
        if len(batch):
            batch = batch.sort_values(["value", "received_at", "frame_id"], kind="mergesort")
            t = pd.to_datetime(batch["received_at"])
            prev = t.groupby(batch["value"]).shift()
            carried = batch["value"].map(lambda v: seen.get(v))
            prev = prev.fillna(pd.to_datetime(carried))
            keep = prev.isna() | ((t - prev) > horizon)
            kept = batch[keep.to_numpy()]
            last = t.groupby(batch["value"]).max()
            for value, when in last.items():
                seen[value] = when.to_pydatetime()
            if len(kept):
                yield kept[["frame_id", "received_at", "value"]]
        wm = state.getCurrentWatermarkMs()
        if wm and wm > 0:
            limit = pd.Timestamp(wm, unit="ms") - horizon
            seen = {v: w for v, w in seen.items() if pd.Timestamp(w) >= limit}
        if seen:
            state.update((seen,))
            newest = max(pd.Timestamp(w) for w in seen.values())
            state.setTimeoutTimestamp(int((newest + horizon).timestamp() * 1000) + 1)
        else:
            state.remove()

    firsts = (
        frames.withWatermark("received_at", memory)
        .withColumn("__bucket", F.pmod(F.xxhash64("value"), F.lit(buckets)))
        .groupBy("__bucket")
        .applyInPandasWithState(step, _DEDUPE_OUT, _DEDUPE_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    )
    drain(firsts.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    return spark.read.parquet(out)


def redeliveries_removed(frames: DataFrame, memory_seconds: int = 3600) -> DataFrame:
    """Batch form of :func:`stream_dedupe_trades`: frames not preceded by an
    identical text within ``memory_seconds`` of arrival. The per-text series
    is cut by arrival hour (a hot text never lands in one task); each hour's
    first frame looks back to the previous hour's last arrival of that text."""
    hour = F.date_trunc("hour", "received_at")

    w = Window.partitionBy("value", "__h").orderBy("received_at", "frame_id")
    inner = frames.withColumn("__h", hour).withColumn("__prev", F.lag("received_at").over(w))
    last = frames.groupBy("value", hour.alias("__h")).agg(F.max("received_at").alias("__last"))
    carry = last.select("value", "__h", F.lag("__last").over(Window.partitionBy("value").orderBy("__h")).alias(
        "__carry"))
    joined = inner.join(carry, ["value", "__h"], "left")
    prev = F.coalesce(F.col("__prev"), F.col("__carry"))
    gap = F.unix_micros("received_at") - F.unix_micros(prev)
    return joined.where(prev.isNull() | (gap > memory_seconds * 1_000_000)).select("frame_id", "received_at", "value")

