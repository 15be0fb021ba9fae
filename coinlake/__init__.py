"""coinlake: a Spark-native market-data engine.

Trade frames and tick messages become event-time price bars; landed market and
candle fetches become daily snapshot and candle tables; both lanes are staged,
combined into hour-partitioned price and volatility marts, checked against
declarative quality rules and summarised for dashboards. Every job is a
DataFrame plan (batch or Structured Streaming) so Catalyst and AQE choose the
physical strategy.
"""

__version__ = "0.1.0"
