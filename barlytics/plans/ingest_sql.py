"""Reference SQL (DuckDB dialect) for the ingest jobs, over views named after the raw tables.

Each constant states, in plain SQL, what the matching job returns; the tests
run both and compare. Shared building blocks are common table expressions.
NaN is tested through the value's text form: DuckDB can fold ``isnan`` to
false from Parquet column statistics even where NaN values occur.
"""


def nan(x: str) -> str:
    return f"(CAST({x} AS VARCHAR) = 'nan')"

# Valid deliveries, symbols trimmed and upper-cased.
VALID_BARS_SQL = f"""
SELECT * FROM (SELECT upper(trim(symbol)) AS symbol, ts, open, high, low, close, volume, dividends, stock_splits, ingested_at FROM bars) b
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
  AND NOT {nan('open')} AND NOT {nan('high')} AND NOT {nan('low')} AND NOT {nan('close')} AND NOT {nan('volume')}
  AND low > 0 AND low <= least(open, close) AND high >= greatest(open, close) AND volume >= 0
"""

# Latest valid delivery per (symbol, ts).
CLEAN_BARS_CTE = f"""
clean_bars AS (
  SELECT symbol, ts, open, high, low, close, volume, dividends, stock_splits, ingested_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, ts
      ORDER BY ingested_at DESC, close DESC, high DESC, low DESC, open DESC, volume DESC) AS rn
    FROM ({VALID_BARS_SQL}) d
  ) v
  WHERE rn = 1
)"""

CLEAN_TICKS_CTE = f"""
clean_ticks AS (
  SELECT DISTINCT ON (tick_id) tick_id, upper(trim(symbol)) AS symbol, ts, price, size, side, venue, received_at
  FROM ticks
  WHERE price > 0 AND NOT {nan('price')} AND size IS NOT NULL AND NOT {nan('size')} AND size > 0
)"""

CLEAN_SIGNALS_CTE = f"""
clean_signals AS (
  SELECT model, symbol, ts, signal_id, p_up, issued_at FROM (
    SELECT s.*, row_number() OVER (PARTITION BY model, s.symbol, s.ts ORDER BY issued_at DESC, signal_id DESC) AS rn
    FROM (SELECT signal_id, model, upper(trim(symbol)) AS symbol, ts, p_up, issued_at FROM signals) s
    JOIN (SELECT symbol, ts FROM clean_bars) b ON b.symbol = s.symbol AND b.ts = s.ts
    WHERE p_up IS NOT NULL AND NOT {nan('p_up')} AND p_up >= 0 AND p_up <= 1
  ) x WHERE rn = 1
)"""

CLEAN_BARS_SQL = f"WITH {CLEAN_BARS_CTE} SELECT * FROM clean_bars"

QUARANTINE_BARS_SQL = f"""
SELECT DISTINCT symbol, ts, ingested_at, reason FROM (
  SELECT upper(trim(symbol)) AS symbol, ts, ingested_at,
    CASE
      WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
        OR {nan('open')} OR {nan('high')} OR {nan('low')} OR {nan('close')} OR {nan('volume')} THEN 'missing_value'
      WHEN low <= 0 OR close <= 0 THEN 'nonpositive_price'
      WHEN high < low OR open < low OR open > high OR close < low OR close > high THEN 'inverted_range'
      WHEN volume < 0 THEN 'negative_volume'
    END AS reason
  FROM bars
) q WHERE reason IS NOT NULL
"""

SERIES_SUMMARY_SQL = f"""
WITH {CLEAN_BARS_CTE}
SELECT symbol, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts FROM clean_bars GROUP BY symbol
"""

SCAN_BARS_SQL = f"""
WITH {CLEAN_BARS_CTE},
bound AS (SELECT max(ts) AS as_of FROM clean_bars)
SELECT symbol, ts, open, high, low, close, volume
FROM clean_bars, bound
WHERE ts <= as_of AND ts >= ((as_of AT TIME ZONE 'UTC') - INTERVAL 2 YEAR) AT TIME ZONE 'UTC'
"""

CLEAN_TICKS_SQL = f"WITH {CLEAN_TICKS_CTE} SELECT * FROM clean_ticks"


def tick_bars_sql(seconds: int) -> str:
    """OHLCV roll-up of clean prints into bars of ``seconds`` since the epoch."""
    return f"""
WITH {CLEAN_TICKS_CTE}
SELECT symbol, to_timestamp(floor(epoch_us(ts) / {seconds * 1_000_000}) * {seconds}) AS ts,
  arg_min(price, (epoch_us(ts), tick_id)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (epoch_us(ts), tick_id)) AS close, sum(size) AS volume, count(*) AS trades
FROM clean_ticks
GROUP BY symbol, floor(epoch_us(ts) / {seconds * 1_000_000})
"""


TICK_BARS_HOURLY_SQL = tick_bars_sql(3600)
TICK_BARS_DAILY_SQL = tick_bars_sql(86400)

CLEAN_SIGNALS_SQL = f"WITH {CLEAN_BARS_CTE}, {CLEAN_SIGNALS_CTE} SELECT * FROM clean_signals"

# Each distinct unusable signal with the first rule it breaks.
QUARANTINE_SIGNALS_SQL = f"""
WITH {CLEAN_BARS_CTE},
raw AS (SELECT DISTINCT model, upper(trim(symbol)) AS symbol, ts, signal_id, p_up, issued_at FROM signals),
checked AS (
  SELECT r.*,
    CASE WHEN r.p_up IS NULL OR {nan('r.p_up')} THEN 'missing_probability'
         WHEN r.p_up < 0 OR r.p_up > 1 THEN 'probability_out_of_range'
         WHEN b.symbol IS NULL THEN 'no_clean_bar' END AS reason
  FROM raw r LEFT JOIN (SELECT DISTINCT symbol, ts FROM clean_bars) b ON b.symbol = r.symbol AND b.ts = r.ts
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

BAR_HISTORY_SQL = f"""
WITH deliveries AS (
  SELECT *, row(open, high, low, close, volume, dividends, stock_splits) AS bar FROM ({VALID_BARS_SQL}) d
  QUALIFY row_number() OVER (PARTITION BY symbol, ts, ingested_at ORDER BY close DESC, high DESC, low DESC, open DESC, volume DESC) = 1
), changes AS (
  SELECT * FROM deliveries WINDOW w AS (PARTITION BY symbol, ts ORDER BY ingested_at)
  QUALIFY row_number() OVER w = 1 OR bar IS DISTINCT FROM lag(bar) OVER w
)
SELECT symbol, ts, row_number() OVER w AS version, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to,
  open, high, low, close, volume, dividends, stock_splits
FROM changes WINDOW w AS (PARTITION BY symbol, ts ORDER BY ingested_at)
"""

RECONCILE_BARS_WITH_TICKS_SQL = f"""
WITH {CLEAN_BARS_CTE}, {CLEAN_TICKS_CTE},
span AS (SELECT min(CAST(ts AS DATE)) AS first, max(CAST(ts AS DATE)) AS last FROM clean_ticks),
days AS (
  SELECT symbol, CAST(ts AS DATE) AS date, arg_max(low, ts) AS low, arg_max(high, ts) AS high
  FROM clean_bars, span WHERE CAST(ts AS DATE) BETWEEN first AND last GROUP BY ALL
), compared AS (
  SELECT symbol, date, p.price, d.high,
    CASE WHEN p.price IS NULL OR d.high IS NULL THEN NULL WHEN p.price > d.high THEN 100 * (p.price - d.high) / d.high
         WHEN p.price < d.low THEN 100 * (d.low - p.price) / d.low ELSE 0 END AS outside
  FROM days d FULL JOIN (SELECT symbol, CAST(ts AS DATE) AS date, price FROM clean_ticks) p USING (symbol, date)
)
SELECT symbol, date, count(price) AS prints,
  CASE WHEN max(high) IS NOT NULL THEN count(*) FILTER (outside > 0.1) END AS stray_prints, max(outside) AS max_deviation_pct,
  CASE WHEN max(high) IS NULL THEN 'no_bar' WHEN count(price) = 0 THEN 'no_prints'
       WHEN count(*) FILTER (outside > 0.1) > 0 THEN 'stray' ELSE 'consistent' END AS status
FROM compared GROUP BY symbol, date
"""
