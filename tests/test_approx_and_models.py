"""Approximate reports checked against exact brute-force answers, and the
models checked against their own definitions and a hold-out baseline."""

import math

import numpy as np
from coinlake.sources.tables import Tables


def test_blocked_correlations_match_brute_force(spark, data_root):
    import os

    from coinlake.operators import analytics, staging

    bars = staging.stg_stream_prices(Tables(spark, os.path.join(data_root, "sf0.01")).minute_bars)
    small = {(r.symbol_a, r.symbol_b): r for r in
             analytics.return_correlations(bars, min_hours=3, block=5, partition_bytes=20_000).collect()}
    whole = {(r.symbol_a, r.symbol_b): r for r in analytics.return_correlations(bars, min_hours=3).collect()}
    assert small.keys() == whole.keys() and len(small) > 0
    returns = analytics.hourly_log_returns(analytics.hourly_closes(bars)).where("log_return IS NOT NULL").toPandas()
    wide = returns.pivot(index="window_hour", columns="symbol", values="log_return")
    for (a, b), row in small.items():
        both = wide[[a, b]].dropna()
        assert row.n_hours == len(both) == whole[(a, b)].n_hours
        xa, xb = both[a].to_numpy(), both[b].to_numpy()
        if xa.std() == 0 or xb.std() == 0:
            assert row.correlation is None
        else:
            expected = float(np.corrcoef(xa, xb)[0, 1])
            assert abs(row.correlation - expected) < 1e-9
            assert abs(whole[(a, b)].correlation - expected) < 1e-9
