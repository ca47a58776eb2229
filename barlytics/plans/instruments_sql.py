"""Reference SQL of the jobs in :mod:`barlytics.plans.instruments`."""

from barlytics.plans.ingest_sql import CLEAN_BARS_SQL, QUARANTINE_BARS_SQL

MISSING_SESSIONS_SQL = f"""
WITH present AS (SELECT DISTINCT symbol, CAST(ts AS DATE) AS session_date FROM ({CLEAN_BARS_SQL})),
sessions AS (SELECT DISTINCT asset_class, session_date FROM present JOIN instruments USING (symbol)),
rejected AS (SELECT symbol, CAST(ts AS DATE) AS session_date, count(*) AS deliveries FROM ({QUARANTINE_BARS_SQL}) GROUP BY ALL)
SELECT i.symbol, s.session_date, i.asset_class, coalesce(r.deliveries, 0) AS deliveries
FROM instruments i
JOIN sessions s ON s.asset_class = i.asset_class AND s.session_date >= i.listed_on
  AND (i.delisted_on IS NULL OR s.session_date < i.delisted_on)
LEFT JOIN rejected r ON r.symbol = i.symbol AND r.session_date = s.session_date
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.symbol = i.symbol AND p.session_date = s.session_date)
"""

SYMBOL_SCAN_BY_ASSET_CLASS_SQL = f"""
WITH counting AS (
  SELECT i.asset_class, b.symbol, b.ts, b.open, b.high, b.low, b.close, b.volume
  FROM ({CLEAN_BARS_SQL}) b JOIN instruments i USING (symbol)
  WHERE CAST(b.ts AS DATE) >= i.listed_on AND (i.delisted_on IS NULL OR CAST(b.ts AS DATE) < i.delisted_on)
)
SELECT * FROM counting c
WHERE ts >= (SELECT max(ts) FROM counting d WHERE d.asset_class = c.asset_class) - INTERVAL 2 YEAR
"""

DIVIDEND_ADJUSTED_BARS_SQL = f"""
WITH priced AS (
  SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS before FROM ({CLEAN_BARS_SQL})
), ratios AS (
  SELECT *, CASE WHEN CAST(dividends AS VARCHAR) <> 'nan' AND dividends > 0 AND dividends < before
                 THEN 1 - dividends / before ELSE 1 END AS ratio
  FROM priced
), factors AS (
  SELECT *, coalesce(product(ratio) OVER (PARTITION BY symbol ORDER BY ts DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS factor
  FROM ratios
)
SELECT symbol, ts, open * factor AS open, high * factor AS high, low * factor AS low, close * factor AS close, volume, factor
FROM factors
"""
