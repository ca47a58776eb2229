"""DuckDB reference SQL for the streams' final results, over the raw tables as views."""

from barlytics.plans.ingest_sql import CLEAN_TICKS_CTE
from barlytics.plans.signals_sql import CLASSIFICATION_METRICS_SQL

# Hourly bars over clean prints received at most an hour after they traded.
STREAM_TICK_BARS_SQL = f"""
WITH {CLEAN_TICKS_CTE}
SELECT symbol, to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS ts,
  arg_min(price, (epoch_us(ts), tick_id)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (epoch_us(ts), tick_id)) AS close, sum(size) AS volume, count(*) AS trades
FROM clean_ticks
WHERE received_at <= ts + INTERVAL 1 HOUR
GROUP BY symbol, floor(epoch_us(ts) / 3600000000)
"""

# Once the feed is consumed, the monitor's hit rates are the batch metrics over all clean signals.
STREAM_SIGNAL_MONITOR_SQL = CLASSIFICATION_METRICS_SQL
