"""Price analytics over minute bars: hourly returns and volatility, drawdown,
spikes, trend fits, gaps, coarser bars, and cross-source reconciliations."""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinlake.functions.numeric import fits_decimal, round_half_away, safe_ratio
from coinlake.functions.symbols import asset_aliases, canonical_symbols
from coinlake.functions.timeparse import hour_of
from coinlake.schemas import BAR_COLUMNS


# ---------------------------------------------------------------- series helpers
def series_previous(df: DataFrame, key: str, ts: str, values: list[str], bucket: str = "day") -> DataFrame:
    """Add ``prev_<ts>`` and ``prev_<v>`` for each value: the row at the
    key's next earlier ``ts`` (rows must be unique per key and ``ts``).

    The series is cut by key and UTC ``bucket`` (``day`` or ``hour``), so no
    task holds a key's whole history; a bucket's first row takes its
    predecessor from a one-row-per-bucket summary of the buckets before."""
    cut = F.date_trunc(bucket, F.col(ts))
    w = Window.partitionBy(key, "__day").orderBy(ts)
    inner = df.withColumn("__day", cut)
    for c in [ts] + values:
        inner = inner.withColumn(f"prev_{c}", F.lag(c).over(w))
    last = df.groupBy(key, cut.alias("__day")).agg(F.max(F.struct(ts, *values)).alias("__last"))
    carry = last.select(key, "__day", F.lag("__last").over(Window.partitionBy(key).orderBy("__day")).alias("__carry"))
    out = inner.join(carry, [key, "__day"], "left").withColumn("__first", F.col(f"prev_{ts}").isNull())
    for c in [ts] + values:
        out = out.withColumn(f"prev_{c}", F.when(F.col("__first"), F.col(f"__carry.{c}")).otherwise(F.col(f"prev_{c}")))
    return out.drop("__day", "__carry", "__first")


def hourly_closes(staged_bars: DataFrame) -> DataFrame:
    """Per symbol (as staged) and UTC hour: the price of the bar with the
    latest event time, then most ticks, then highest price."""
    best = F.max(F.struct("event_timestamp", "record_count", "price_usd"))
    return staged_bars.groupBy("symbol", hour_of(F.col("event_timestamp")).alias("window_hour")).agg(
        best["price_usd"].alias("close_price")
    )


def hourly_log_returns(closes: DataFrame) -> DataFrame:
    """Add ``log_return`` = ln(close / close of the hour just before), null
    when the symbol has no close in that hour. The previous hour is found by
    an equi-join on (symbol, hour - 1), so no task holds a symbol's series."""
    prev = closes.select(
        "symbol",
        (F.col("window_hour") + F.make_dt_interval(hours=F.lit(1))).alias("window_hour"),
        F.col("close_price").alias("__prev_close"),
    )
    return closes.join(prev, ["symbol", "window_hour"], "left").select(
        "symbol", "window_hour", "close_price",
        F.ln(F.col("close_price") / F.col("__prev_close")).alias("log_return"),
    )


# ---------------------------------------------------------------- volatility
def rolling_24h_volatility(staged_bars: DataFrame, hours: int = 24, min_returns: int = 12) -> DataFrame:
    """Rolling population stddev of hourly log returns over the last
    ``hours`` hours (the current one included), when at least
    ``min_returns`` returns are defined.

    Each return is sent to the ``hours`` windows that contain it and every
    window is a mergeable aggregate keyed by (symbol, hour), so the work
    spreads over all symbol-hours instead of one sorted series per symbol."""
    r = hourly_log_returns(hourly_closes(staged_bars))
    spread = r.where(F.col("log_return").isNotNull()).select(
        "symbol",
        F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("__k"),
        "window_hour", "log_return",
    ).select(
        "symbol",
        (F.col("window_hour") + F.make_dt_interval(hours=F.col("__k"))).alias("window_hour"),
        "log_return",
    )
    windows = spread.groupBy("symbol", "window_hour").agg(
        F.count(F.lit(1)).alias("__n"), F.stddev_pop("log_return").alias("__sd")
    )
    n = F.coalesce(F.col("__n"), F.lit(0))
    return r.join(windows, ["symbol", "window_hour"], "left").select(
        "symbol", "window_hour", "close_price", "log_return",
        n.cast("int").alias("n_returns"),
        F.when(n >= min_returns, F.col("__sd")).alias("vol_24h"),
    )


def ewma_volatility(staged_bars: DataFrame, lam: float = 0.94) -> DataFrame:
    """Exponentially weighted volatility of each symbol's defined hourly
    returns: v1 = r1^2, v_t = lam * v_(t-1) + (1 - lam) * r_t^2, vol = sqrt(v).

    A week's own part of v is a weighted running sum. What earlier weeks leave
    over is carried in from one summary row per symbol and week, so no task
    holds a symbol's whole series."""
    square, n = F.col("log_return") * F.col("log_return"), F.col("__n")
    power = lambda e: F.pow(F.lit(lam), e)
    week = Window.partitionBy("symbol", "__week").orderBy("window_hour")
    r = hourly_log_returns(hourly_closes(staged_bars)).where(F.col("log_return").isNotNull())
    r = r.withColumn("__week", F.date_trunc("week", "window_hour")).withColumn("__n", F.row_number().over(week))
    r = r.withColumn("__own", (1 - lam) * power(n) * F.sum(square * power(-n)).over(week))

    weeks = r.groupBy("symbol", "__week").agg(
        F.max("__n").alias("n"), F.max_by("__own", "__n").alias("own"), F.min_by(square, "__n").alias("first"))
    series = Window.partitionBy("symbol").orderBy("__week")
    before = F.collect_list(F.struct("n", "own")).over(series.rowsBetween(Window.unboundedPreceding, -1))
    weeks = weeks.select("symbol", "__week", before.alias("before"), F.first("first").over(series).alias("start"))
    carried = F.aggregate("before", F.col("start"), lambda v, w: v * power(w["n"]) + w["own"])
    weeks = weeks.select("symbol", "__week", carried.alias("__carried"))
    return r.join(weeks, ["symbol", "__week"]).select(
        "symbol", "window_hour", "log_return", F.sqrt(F.col("__own") + power(n) * F.col("__carried")).alias("ewma_vol"))


def max_drawdown(staged_bars: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall per symbol over its whole bar history.

    The running peak is computed in two levels, so no task holds a symbol's
    history: a running max inside each (symbol, day), and a carry-in equal to
    the max of all earlier days, taken from a one-row-per-day summary."""
    day = F.to_date("event_timestamp")
    bars = staged_bars.select("symbol", "event_timestamp", F.col("price_usd").alias("price"), day.alias("__day"))
    day_max = bars.groupBy("symbol", "__day").agg(F.max("price").alias("__dmax"))
    carry = day_max.select(
        "symbol", "__day",
        F.max("__dmax").over(
            Window.partitionBy("symbol").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("__carry"),
    )
    # Bars at the same instant share one peak: the running max over all rows
    # up to and including that instant.
    w = Window.partitionBy("symbol", "__day").orderBy("event_timestamp").rangeBetween(Window.unboundedPreceding, 0)
    peaks = bars.withColumn("__inner", F.max("price").over(w)).join(carry, ["symbol", "__day"], "left")
    peaks = peaks.withColumn("peak", F.greatest("__inner", "__carry")).withColumn(
        "dd", F.col("price") / F.col("peak") - 1
    )
    # Deepest drawdown; earliest time reaching it; lowest price there.
    worst = peaks.groupBy("symbol").agg(
        F.min(F.struct("dd", "event_timestamp", "price", "peak")).alias("__w")
    ).select(
        "symbol",
        F.col("__w.dd").alias("max_drawdown"),
        F.col("__w.event_timestamp").alias("trough_time"),
        F.col("__w.peak").alias("peak_price"),
        F.col("__w.price").alias("trough_price"),
    )
    peak_time = (
        bars.join(worst, "symbol")
        .where((F.col("event_timestamp") <= F.col("trough_time")) & (F.col("price") == F.col("peak_price")))
        .groupBy("symbol")
        .agg(F.max("event_timestamp").alias("peak_time"))
    )
    return worst.join(peak_time, "symbol", "left").select(
        "symbol", "max_drawdown", "peak_time", "peak_price", "trough_time", "trough_price"
    )


# ---------------------------------------------------------------- bar series
def price_spike_alerts(staged_bars: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Representative bars whose price moved more than ``threshold`` from the
    symbol's previous bar time."""
    from coinlake.operators.reports import representative_bars

    rep = series_previous(representative_bars(staged_bars), "symbol", "event_timestamp", ["price_usd"])
    change = F.col("price_usd") / F.col("prev_price_usd") - 1
    return rep.where(F.col("prev_price_usd").isNotNull()).select(
        "symbol", "event_timestamp", "price_usd", F.col("prev_price_usd").alias("prev_price"), change.alias("change")
    ).where(F.abs(F.col("change")) > threshold)


def bar_gap_report(staged_bars: DataFrame) -> DataFrame:
    """Runs of missing minutes between consecutive distinct bar window ends
    of each symbol."""
    ends = staged_bars.where(F.col("window_end").isNotNull()).select("symbol", "window_end").distinct()
    s = series_previous(ends, "symbol", "window_end", [])
    diff_us = F.unix_micros("window_end") - F.unix_micros("prev_window_end")
    one = F.make_dt_interval(mins=F.lit(1))
    return s.where(F.col("prev_window_end").isNotNull() & (diff_us > 60_000_000)).select(
        "symbol",
        (F.col("prev_window_end") + one).alias("gap_start"),
        (F.col("window_end") - one).alias("gap_end"),
        (F.floor(diff_us / 60_000_000) - 1).cast("bigint").alias("missing_minutes"),
    )


def price_trend_fit(staged_bars: DataFrame, min_bars: int = 10) -> DataFrame:
    """Least-squares line of ln(price) against hours since the day's start,
    per symbol and date with at least ``min_bars`` bars."""
    x = (F.unix_micros("event_timestamp") - F.unix_micros(F.col("event_date").cast("timestamp"))) / 3.6e9
    y = F.ln("price_usd")
    pts = staged_bars.select("symbol", "event_date", x.alias("x"), y.alias("y"))
    fit = pts.groupBy("symbol", "event_date").agg(
        F.count(F.lit(1)).alias("bars"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("__r2"),
        F.var_pop("y").alias("__vy"),
    )
    return fit.where(F.col("bars") >= min_bars).select(
        "symbol", "event_date", "bars", "slope", "intercept",
        F.when(F.col("__vy") > 0, F.col("__r2")).alias("r2"),
    )


def rollup_minute_bars(staged_bars: DataFrame, size_minutes: int = 60) -> DataFrame:
    """Coarser bars from minute bars' own statistics: tick-weighted mean,
    pooled population stddev, first open and last close, min, max, counts."""
    if size_minutes <= 0 or (24 * 60) % size_minutes:
        raise ValueError("window size must be a whole number of minutes dividing a day")
    need = ["window_start", "record_count", "avg_price", "price_stddev", "min_price", "max_price", "open_price",
            "close_price"]
    rows = staged_bars
    for c in need:
        rows = rows.where(F.col(c).isNotNull())
    rows = rows.dropDuplicates()
    n, m, s = F.col("record_count"), F.col("avg_price"), F.col("price_stddev")
    us = F.unix_micros("window_start")
    agg = rows.groupBy("symbol", F.window("window_start", f"{size_minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.sum(n).alias("record_count"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.max(F.struct((-us).alias("t"), n.alias("n"), F.col("open_price").alias("v"))).alias("__o"),
        F.max(F.struct(us.alias("t"), n.alias("n"), F.col("close_price").alias("v"))).alias("__c"),
        # Tick-weighted sum of means, exact in decimals (means carry 6
        # places), so the rolled-up mean does not depend on summation order;
        # means that such a decimal can't hold are summed as they are.
        F.sum(n.cast("decimal(20,0)") * m.try_cast("decimal(18,6)")).alias("__sm"),
        F.count_if(~fits_decimal(m, 18, 6)).alias("__plain"),
        F.sum(n * m).alias("__fm"),
        F.sum(n * (s * s + m * m)).alias("__sq"),
    )
    total = F.when(F.col("__plain") > 0, F.col("__fm")).otherwise(F.col("__sm").cast("double"))
    mean = safe_ratio(total, F.col("record_count"))
    var = safe_ratio(F.col("__sq"), F.col("record_count")) - mean * mean
    return agg.select(
        "symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.col("__o.v").alias("open_price"), F.col("__c.v").alias("close_price"),
        "min_price", "max_price",
        round_half_away(mean, 6).alias("avg_price"),
        round_half_away(F.sqrt(F.when(var > 0, var).otherwise(var * 0.0)), 6).alias("price_stddev"),
        "record_count", "bars",
    )


def bars_vs_ticks(stored_bars: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored minute bars against bars recomputed from ticks, per symbol and
    window start: ``match``, ``differs``, ``missing_stored`` or
    ``missing_ticks``."""
    stored = stored_bars.where(F.col("window_start").isNotNull()).select(*BAR_COLUMNS).dropDuplicates()
    rec = recomputed.select("symbol", "window_start", F.col("record_count").alias("recomputed_ticks"),
                            F.col("close_price").alias("__rclose"))
    # A key's distinct stored rows are few (a replayed or restarted stream),
    # so their close prices travel as a small set and one join suffices.
    side = stored.groupBy("symbol", "window_start").agg(
        F.count(F.lit(1)).alias("stored_bars"),
        F.sum(F.coalesce("record_count", F.lit(0))).alias("stored_ticks"),
        F.collect_set("close_price").alias("__closes"),
    )
    both = side.join(rec, ["symbol", "window_start"], "full").withColumn(
        "__hit", F.array_contains(F.col("__closes"), F.col("__rclose"))
    )
    status = (
        F.when(F.col("stored_bars").isNull(), "missing_stored")
        .when(F.col("recomputed_ticks").isNull(), "missing_ticks")
        .when((F.col("stored_ticks") == F.col("recomputed_ticks")) & F.coalesce(F.col("__hit"), F.lit(False)), "match")
        .otherwise("differs")
    )
    return both.select(
        "symbol", "window_start",
        F.coalesce("stored_bars", F.lit(0)).cast("bigint").alias("stored_bars"),
        F.coalesce("stored_ticks", F.lit(0)).cast("bigint").alias("stored_ticks"),
        "recomputed_ticks", status.alias("status"),
    )


# ---------------------------------------------------------------- cross-asset
def return_correlations(staged_bars: DataFrame, min_hours: int = 24, block: int = 1024,
                        partition_bytes: int = 256 * 1024 * 1024) -> DataFrame:
    """Pearson correlation of hourly log returns for every pair of symbols
    a < b, over the hours where both have a return (pairs with at least
    ``min_hours`` such hours).

    Pairwise-complete sums are Gram products of the hour-by-symbol return
    matrix and its mask. Hour rows are spread over tasks of about
    ``partition_bytes`` of dense matrix each; a task multiplies its rows
    block by block (``block`` symbols a side), so it never holds more than
    two blocks' products, and emits one partial row per symbol pair; Spark
    adds the partials. No step joins symbols to each other or materialises
    pairs per hour."""
    import math as _math

    r = hourly_log_returns(hourly_closes(staged_bars)).where(F.col("log_return").isNotNull())
    syms = r.select("symbol").distinct().withColumn(
        "__i", (F.row_number().over(Window.orderBy("symbol")) - 1).cast("int")
    )
    n_sym = syms.count()
    schema = "symbol_a string, symbol_b string, n_hours int, correlation double"
    if n_sym < 2:
        return staged_bars.sparkSession.createDataFrame([], schema)
    cells = r.join(syms, "symbol").select("window_hour", "__i", "log_return")
    rows = cells.groupBy("window_hour").agg(F.collect_list(F.struct("__i", "log_return")).alias("__v"))
    n_hours = rows.count()
    tasks = max(1, _math.ceil(n_hours * n_sym * 16 / partition_bytes))
    rows = rows.repartition(tasks)
    blocks = [(lo, min(lo + block, n_sym)) for lo in range(0, n_sym, block)]

    def gram(batches):
        frames = [pdf for pdf in batches if len(pdf)]
        if not frames:
            return
        vals = pd.concat(frames, ignore_index=True)["__v"]
        x = np.zeros((len(vals), n_sym))
        m = np.zeros((len(vals), n_sym))
        for k, entries in enumerate(vals):
            for item in entries:
                x[k, item["__i"]] = item["log_return"]
                m[k, item["__i"]] = 1.0
        x2 = x * x
        for bi, (ilo, ihi) in enumerate(blocks):
            for jlo, jhi in blocks[bi:]:
                xi, mi, x2i = x[:, ilo:ihi], m[:, ilo:ihi], x2[:, ilo:ihi]
                xj, mj, x2j = x[:, jlo:jhi], m[:, jlo:jhi], x2[:, jlo:jhi]
                n = mi.T @ mj
                sx, sxx = xi.T @ mj, x2i.T @ mj
                sy, syy = (xj.T @ mi).T, (x2j.T @ mi).T
                sxy = xi.T @ xj
                a, b = np.meshgrid(np.arange(ilo, ihi), np.arange(jlo, jhi), indexing="ij")
                keep = (a < b) & (n > 0)
                if keep.any():
                    yield pd.DataFrame({
                        "a": a[keep], "b": b[keep], "n": n[keep], "sx": sx[keep], "sxx": sxx[keep],
                        "sy": sy[keep], "syy": syy[keep], "sxy": sxy[keep],
                    })

    partial = rows.mapInPandas(
        gram, "a int, b int, n double, sx double, sxx double, sy double, syy double, sxy double")
    total = partial.groupBy("a", "b").agg(*(F.sum(c).alias(c) for c in ("n", "sx", "sxx", "sy", "syy", "sxy")))
    n = F.col("n")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    # Constant returns leave a rounding error of their sum of squares.
    varies = (vx > 1e-12 * F.col("sxx")) & (vy > 1e-12 * F.col("syy"))
    corr = F.when(varies, cov / F.sqrt(vx * vy))
    names = syms
    out = (
        total.where(n >= min_hours)
        .join(names.select(F.col("__i").alias("a"), F.col("symbol").alias("symbol_a")), "a")
        .join(names.select(F.col("__i").alias("b"), F.col("symbol").alias("symbol_b")), "b")
    )
    return out.select("symbol_a", "symbol_b", n.cast("int").alias("n_hours"), corr.alias("correlation"))


# ---------------------------------------------------------------- coverage
def asset_activity_summary(ticks: DataFrame, staged_bars: DataFrame, staged_snapshots: DataFrame,
                           staged_candles: DataFrame, assets: DataFrame) -> DataFrame:
    """Per canonical symbol: ticks, bars, distinct snapshot days, candles and
    the bar time span. Each lane is reduced on its own before the union."""
    zero = F.lit(0).cast("bigint")
    none_ts = F.lit(None).cast("timestamp")
    t = canonical_symbols(ticks, assets).groupBy("symbol").agg(F.count(F.lit(1)).alias("ticks")).select(
        "symbol", "ticks", zero.alias("bars"), zero.alias("snapshot_days"), zero.alias("candles"),
        none_ts.alias("first_bar"), none_ts.alias("last_bar"))
    b = canonical_symbols(staged_bars, assets).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.min("event_timestamp").alias("first_bar"),
        F.max("event_timestamp").alias("last_bar")).select(
        "symbol", zero.alias("ticks"), "bars", zero.alias("snapshot_days"), zero.alias("candles"),
        "first_bar", "last_bar")
    s = canonical_symbols(staged_snapshots, assets).groupBy("symbol").agg(
        F.count_distinct("snapshot_date").alias("snapshot_days")).select(
        "symbol", zero.alias("ticks"), zero.alias("bars"), "snapshot_days", zero.alias("candles"),
        none_ts.alias("first_bar"), none_ts.alias("last_bar"))
    c = canonical_symbols(staged_candles, assets).groupBy("symbol").agg(F.count(F.lit(1)).alias("candles")).select(
        "symbol", zero.alias("ticks"), zero.alias("bars"), zero.alias("snapshot_days"), "candles",
        none_ts.alias("first_bar"), none_ts.alias("last_bar"))
    return t.unionByName(b).unionByName(s).unionByName(c).groupBy("symbol").agg(
        F.sum("ticks").alias("ticks"), F.sum("bars").alias("bars"), F.sum("snapshot_days").alias("snapshot_days"),
        F.sum("candles").alias("candles"), F.min("first_bar").alias("first_bar"), F.max("last_bar").alias("last_bar"),
    )


def unresolved_symbols(frame_pairs: DataFrame, bars: DataFrame, snapshots: DataFrame, candles: DataFrame,
                       assets: DataFrame) -> DataFrame:
    """Per source, labels that do not resolve through the asset dictionary
    and how many rows carry each. Labels are counted first (map-side), then
    checked against the dictionary."""
    pairs = assets.where(F.col("pair").isNotNull()).select(F.col("pair").alias("label")).distinct()
    aliases = asset_aliases(assets).select(F.col("alias").alias("__u"))

    def count_labels(df: DataFrame, col: str, source: str) -> DataFrame:
        return df.groupBy(F.col(col).alias("label")).agg(F.count(F.lit(1)).alias("row_count")).withColumn(
            "source", F.lit(source))

    frames = count_labels(frame_pairs, "pair", "trade_frames").join(pairs, "label", "left_anti")
    labelled = [count_labels(bars, "symbol", "minute_bars"), count_labels(snapshots, "symbol", "market_snapshots"),
                count_labels(candles, "symbol", "ohlc_candles")]
    out = frames
    for df in labelled:
        out = out.unionByName(
            df.join(aliases, F.upper(F.col("label")) == F.col("__u"), "left_anti")
        )
    return out.select("source", "label", "row_count")
