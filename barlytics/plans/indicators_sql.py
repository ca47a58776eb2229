"""Reference SQL (DuckDB dialect) for the indicator tables.

Rolling indicators are plain window queries over the clean bars; recursive
indicators are recursive CTEs that step one row at a time per symbol, the
literal definition the grouped pass must agree with.
"""

from barlytics.plans.ingest_sql import CLEAN_BARS_CTE

SEQ_CTE = CLEAN_BARS_CTE + """,
s AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i FROM clean_bars)"""


def _frames(*ns: int) -> str:
    parts = ["w AS (PARTITION BY symbol ORDER BY ts)"]
    parts += [f"w{n} AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)" for n in ns]
    return "WINDOW " + ", ".join(parts)


def _mean(x: str, n: int) -> str:
    return f"CASE WHEN count({x}) OVER w{n} = {n} THEN avg({x}) OVER w{n} END"


BAR_RETURNS_SQL = f"""
WITH {SEQ_CTE}
SELECT symbol, ts, close / lag(close) OVER w - 1 AS returns, ln(close / lag(close) OVER w) AS log_returns
FROM s {_frames()}
"""

SMA_SQL = f"""
WITH {SEQ_CTE}
SELECT symbol, ts, {_mean('close', 7)} AS sma_7, {_mean('close', 14)} AS sma_14, {_mean('close', 21)} AS sma_21,
  {_mean('close', 50)} AS sma_50, {_mean('close', 200)} AS sma_200
FROM s {_frames(7, 14, 21, 50, 200)}
"""

PRICE_TO_SMA_SQL = f"""
WITH {SEQ_CTE}
SELECT symbol, ts, close / ({_mean('close', 7)}) AS price_to_sma7, close / ({_mean('close', 21)}) AS price_to_sma21,
  close / ({_mean('close', 50)}) AS price_to_sma50
FROM s {_frames(7, 21, 50)}
"""

VOLATILITY_SQL = f"""
WITH {SEQ_CTE},
r AS (SELECT symbol, ts, close / lag(close) OVER w - 1 AS returns FROM s {_frames()})
SELECT symbol, ts,
  CASE WHEN count(returns) OVER w7 = 7 THEN stddev_samp(returns) OVER w7 END AS volatility_7,
  CASE WHEN count(returns) OVER w21 = 21 THEN stddev_samp(returns) OVER w21 END AS volatility_21
FROM r {_frames(7, 21)}
"""

MOMENTUM_SQL = f"""
WITH {SEQ_CTE}
SELECT symbol, ts, close - lag(close, 7) OVER w AS momentum_7, close - lag(close, 14) OVER w AS momentum_14,
  close - lag(close, 21) OVER w AS momentum_21
FROM s {_frames()}
"""

RATE_OF_CHANGE_SQL = f"""
WITH {SEQ_CTE}
SELECT symbol, ts,
  100 * (close - lag(close, 7) OVER w) / lag(close, 7) OVER w AS roc_7,
  100 * (close - lag(close, 14) OVER w) / lag(close, 14) OVER w AS roc_14,
  100 * (close - lag(close, 21) OVER w) / lag(close, 21) OVER w AS roc_21,
  100 * (close - lag(close, 12) OVER w) / lag(close, 12) OVER w AS roc_ta
FROM s {_frames()}
"""

CCI_SQL = f"""
WITH {SEQ_CTE},
t AS (SELECT symbol, ts, (high + low + close) / 3 AS tp FROM s),
m AS (SELECT symbol, ts, tp, avg(tp) OVER w20 AS m, count(tp) OVER w20 AS n, list(tp) OVER w20 AS frame
      FROM t {_frames(20)})
SELECT symbol, ts,
  CASE WHEN n = 20 AND list_avg(list_transform(frame, lambda x: abs(x - m))) <> 0
       THEN (tp - m) / (0.015 * list_avg(list_transform(frame, lambda x: abs(x - m)))) END AS cci
FROM m
"""

_HL14 = "max(high) OVER w14", "min(low) OVER w14", "count(close) OVER w14"

STOCHASTIC_SQL = f"""
WITH {SEQ_CTE},
k AS (SELECT symbol, ts,
        CASE WHEN {_HL14[2]} = 14 AND {_HL14[0]} <> {_HL14[1]}
             THEN 100 * (close - {_HL14[1]}) / ({_HL14[0]} - {_HL14[1]}) END AS stoch_k
      FROM s {_frames(14)})
SELECT symbol, ts, stoch_k, {_mean('stoch_k', 3)} AS stoch_d FROM k {_frames(3)}
"""

WILLIAMS_R_SQL = f"""
WITH {SEQ_CTE}
SELECT symbol, ts,
  CASE WHEN {_HL14[2]} = 14 AND {_HL14[0]} <> {_HL14[1]}
       THEN -100 * ({_HL14[0]} - close) / ({_HL14[0]} - {_HL14[1]}) END AS williams_r
FROM s {_frames(14)}
"""

BOLLINGER_SQL = f"""
WITH {SEQ_CTE},
b AS (SELECT symbol, ts, close, {_mean('close', 20)} AS bb_mid,
        CASE WHEN count(close) OVER w20 = 20 THEN stddev_pop(close) OVER w20 END AS sd
      FROM s {_frames(20)})
SELECT symbol, ts, bb_mid, bb_mid + 2 * sd AS bb_high, bb_mid - 2 * sd AS bb_low,
  100 * ((bb_mid + 2 * sd) - (bb_mid - 2 * sd)) / bb_mid AS bb_width,
  CASE WHEN (bb_mid + 2 * sd) - (bb_mid - 2 * sd) <> 0
       THEN (close - (bb_mid - 2 * sd)) / ((bb_mid + 2 * sd) - (bb_mid - 2 * sd)) END AS bb_pct,
  CASE WHEN close > bb_mid + 2 * sd THEN 1 ELSE 0 END AS bb_high_indicator,
  CASE WHEN close < bb_mid - 2 * sd THEN 1 ELSE 0 END AS bb_low_indicator
FROM b
"""

BOLLINGER_BASIC_SQL = f"""
WITH {SEQ_CTE},
b AS (SELECT symbol, ts, {_mean('close', 20)} AS bb_mid,
        CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS sd
      FROM s {_frames(20)})
SELECT symbol, ts, bb_mid, bb_mid + 2 * sd AS bb_high, bb_mid - 2 * sd AS bb_low,
  ((bb_mid + 2 * sd) - (bb_mid - 2 * sd)) / bb_mid AS bb_width
FROM b
"""

TRUE_RANGE_CTE = SEQ_CTE + f""",
tr AS (SELECT *, greatest(high - low, coalesce(abs(high - lag(close) OVER w), 0),
                          coalesce(abs(low - lag(close) OVER w), 0)) AS true_range
       FROM s {_frames()})"""

TRUE_RANGE_SQL = f"WITH {TRUE_RANGE_CTE} SELECT symbol, ts, true_range FROM tr"

ATR_BASIC_SQL = f"""
WITH {TRUE_RANGE_CTE}
SELECT symbol, ts, {_mean('true_range', 14)} AS atr FROM tr {_frames(14)}
"""

RSI_BASIC_SQL = f"""
WITH {SEQ_CTE},
d AS (SELECT symbol, ts, coalesce(close - lag(close) OVER w, 0) AS d FROM s {_frames()}),
g AS (SELECT symbol, ts, {_mean('greatest(d, 0)', 14)} AS g, {_mean('greatest(-d, 0)', 14)} AS l FROM d {_frames(14)})
SELECT symbol, ts,
  CASE WHEN l = 0 AND g > 0 THEN 100.0 WHEN l = 0 THEN NULL ELSE 100 - 100 / (1 + g / l) END AS rsi
FROM g
"""

KELTNER_SQL = f"""
WITH {SEQ_CTE}
SELECT symbol, ts, {_mean('(high + low + close) / 3', 20)} AS keltner_mid,
  avg((4 * high - 2 * low + close) / 3) OVER w20 AS keltner_high,
  avg((-2 * high + 4 * low + close) / 3) OVER w20 AS keltner_low
FROM s {_frames(20)}
"""

OBV_SQL = f"""
WITH {SEQ_CTE},
st AS (SELECT symbol, ts, i, CASE WHEN close < lag(close) OVER w THEN -volume ELSE volume END AS step FROM s {_frames()})
SELECT symbol, ts, sum(step) OVER (PARTITION BY symbol ORDER BY ts ROWS UNBOUNDED PRECEDING) AS obv FROM st
"""

CMF_SQL = f"""
WITH {SEQ_CTE},
m AS (SELECT *, CASE WHEN high = low THEN 0.0 ELSE (2 * close - low - high) / (high - low) END AS m FROM s)
SELECT symbol, ts,
  CASE WHEN count(close) OVER w20 = 20 AND sum(volume) OVER w20 <> 0
       THEN sum(m * volume) OVER w20 / sum(volume) OVER w20 END AS cmf
FROM m {_frames(20)}
"""

VWAP_SQL = f"""
WITH {SEQ_CTE}
SELECT symbol, ts,
  CASE WHEN count(close) OVER w14 = 14 AND sum(volume) OVER w14 <> 0
       THEN sum((high + low + close) / 3 * volume) OVER w14 / sum(volume) OVER w14 END AS vwap
FROM s {_frames(14)}
"""

VOLUME_RATIO_SQL = f"""
WITH {SEQ_CTE},
v AS (SELECT symbol, ts, volume, {_mean('volume', 7)} AS volume_sma_7 FROM s {_frames(7)})
SELECT symbol, ts, volume_sma_7, CASE WHEN volume_sma_7 <> 0 THEN volume / volume_sma_7 END AS volume_ratio FROM v
"""

FORWARD_LABELS_CTE = SEQ_CTE + f""",
labels AS (SELECT symbol, ts, i, close, lead(close, 7) OVER w AS future_close FROM s {_frames()})"""

FORWARD_LABELS_SQL = f"""
WITH {FORWARD_LABELS_CTE}
SELECT symbol, ts, future_close,
  CASE WHEN future_close IS NULL THEN NULL WHEN future_close > close THEN 1 ELSE 0 END AS target,
  100 * (future_close - close) / close AS price_change_pct
FROM labels
"""

WEEKDAY_ENCODING_SQL = f"""
WITH {CLEAN_BARS_CTE},
d AS (SELECT symbol, ts, isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) - 1 AS d FROM clean_bars)
SELECT symbol, ts, sin(2 * pi() * d / 7) AS dayofweek_sin, cos(2 * pi() * d / 7) AS dayofweek_cos FROM d
"""

ABOVE_SMA21_HIT_RATE_SQL = f"""
WITH {FORWARD_LABELS_CTE},
j AS (SELECT symbol, close, {_mean('close', 21)} AS sma_21,
        CASE WHEN future_close IS NULL THEN NULL WHEN future_close > close THEN 1 ELSE 0 END AS target
      FROM labels {_frames(21)})
SELECT symbol, CASE WHEN close > sma_21 THEN 'above' ELSE 'below' END AS side,
  count(*) AS rows, sum(target) AS up, 100.0 * sum(target) / count(*) AS up_rate
FROM j WHERE sma_21 IS NOT NULL AND target IS NOT NULL
GROUP BY 1, 2
"""

_EMA_SPANS = (7, 14, 21, 50, 200)

EMA_SQL = f"""
WITH RECURSIVE {SEQ_CTE},
e AS (
  SELECT symbol, i, ts, {', '.join(f'close AS e{n}' for n in _EMA_SPANS)} FROM s WHERE i = 0
  UNION ALL
  SELECT s.symbol, s.i, s.ts,
    {', '.join(f'(1 - 2.0 / {n + 1}) * e.e{n} + 2.0 / {n + 1} * s.close' for n in _EMA_SPANS)}
  FROM e JOIN s ON s.symbol = e.symbol AND s.i = e.i + 1
)
SELECT symbol, ts, {', '.join(f'e{n} AS ema_{n}' for n in _EMA_SPANS)} FROM e
"""

MACD_BASIC_SQL = f"""
WITH RECURSIVE {SEQ_CTE},
e AS (
  SELECT symbol, i, ts, close AS e12, close AS e26, CAST(0 AS DOUBLE) AS sig FROM s WHERE i = 0
  UNION ALL
  SELECT s.symbol, s.i, s.ts,
    (1 - 2.0 / 13) * e.e12 + 2.0 / 13 * s.close,
    (1 - 2.0 / 27) * e.e26 + 2.0 / 27 * s.close,
    0.8 * e.sig + 0.2 * (((1 - 2.0 / 13) * e.e12 + 2.0 / 13 * s.close) - ((1 - 2.0 / 27) * e.e26 + 2.0 / 27 * s.close))
  FROM e JOIN s ON s.symbol = e.symbol AND s.i = e.i + 1
)
SELECT symbol, ts, e12 - e26 AS macd, sig AS macd_signal, (e12 - e26) - sig AS macd_diff FROM e
"""

MACD_SQL = f"""
WITH RECURSIVE {SEQ_CTE},
e AS (
  SELECT symbol, i, ts, close AS e12, close AS e26, CAST(NULL AS DOUBLE) AS sig FROM s WHERE i = 0
  UNION ALL
  SELECT s.symbol, s.i, s.ts, n12, n26,
    CASE WHEN s.i = 25 THEN n12 - n26 WHEN s.i > 25 THEN 0.8 * e.sig + 0.2 * (n12 - n26) END
  FROM e JOIN s ON s.symbol = e.symbol AND s.i = e.i + 1,
  LATERAL (SELECT (1 - 2.0 / 13) * e.e12 + 2.0 / 13 * s.close AS n12,
                  (1 - 2.0 / 27) * e.e26 + 2.0 / 27 * s.close AS n26)
)
SELECT symbol, ts,
  CASE WHEN i >= 25 THEN e12 - e26 END AS macd,
  CASE WHEN i >= 33 THEN sig END AS macd_signal,
  CASE WHEN i >= 33 THEN (e12 - e26) - sig END AS macd_diff
FROM e
"""

RSI_WILDER_SQL = f"""
WITH RECURSIVE {SEQ_CTE},
d AS (SELECT symbol, i, ts, coalesce(close - lag(close) OVER w, 0) AS d FROM s {_frames()}),
e AS (
  SELECT symbol, i, ts, CAST(0 AS DOUBLE) AS g, CAST(0 AS DOUBLE) AS l FROM d WHERE i = 0
  UNION ALL
  SELECT d.symbol, d.i, d.ts, (13.0 / 14) * e.g + (1.0 / 14) * greatest(d.d, 0),
         (13.0 / 14) * e.l + (1.0 / 14) * greatest(-d.d, 0)
  FROM e JOIN d ON d.symbol = e.symbol AND d.i = e.i + 1
)
SELECT symbol, ts, CASE WHEN i < 13 THEN NULL WHEN l = 0 THEN 100.0 ELSE 100 - 100 / (1 + g / l) END AS rsi FROM e
"""

ATR_WILDER_SQL = f"""
WITH RECURSIVE {TRUE_RANGE_CTE},
seed AS (SELECT symbol, avg(true_range) AS a FROM tr WHERE i <= 13 GROUP BY symbol HAVING count(*) = 14),
e AS (
  SELECT tr.symbol, tr.i, tr.ts, seed.a AS atr FROM tr JOIN seed USING (symbol) WHERE tr.i = 13
  UNION ALL
  SELECT tr.symbol, tr.i, tr.ts, (13 * e.atr + tr.true_range) / 14
  FROM e JOIN tr ON tr.symbol = e.symbol AND tr.i = e.i + 1
)
SELECT tr.symbol, tr.ts, coalesce(e.atr, 0.0) AS atr FROM tr LEFT JOIN e ON e.symbol = tr.symbol AND e.i = tr.i
"""

ADX_SQL = f"""
WITH RECURSIVE {TRUE_RANGE_CTE},
dm AS (
  SELECT symbol, i, ts, true_range AS t,
    CASE WHEN high - lag(high) OVER w > 0 AND high - lag(high) OVER w > lag(low) OVER w - low
         THEN high - lag(high) OVER w ELSE 0.0 END AS p,
    CASE WHEN lag(low) OVER w - low > 0 AND lag(low) OVER w - low > high - lag(high) OVER w
         THEN lag(low) OVER w - low ELSE 0.0 END AS m
  FROM tr {_frames()}
),
seed AS (SELECT symbol, sum(t) AS st, sum(p) AS sp, sum(m) AS sm FROM dm WHERE i BETWEEN 1 AND 14
         GROUP BY symbol HAVING count(*) = 14),
sm AS (
  SELECT dm.symbol, dm.i, dm.ts, seed.st, seed.sp, seed.sm FROM dm JOIN seed USING (symbol) WHERE dm.i = 14
  UNION ALL
  SELECT dm.symbol, dm.i, dm.ts, sm.st - sm.st / 14 + dm.t, sm.sp - sm.sp / 14 + dm.p, sm.sm - sm.sm / 14 + dm.m
  FROM sm JOIN dm ON dm.symbol = sm.symbol AND dm.i = sm.i + 1
),
di AS (
  SELECT symbol, i, ts,
    CASE WHEN st = 0 THEN 0.0 ELSE 100 * sp / st END AS dp,
    CASE WHEN st = 0 THEN 0.0 ELSE 100 * sm / st END AS dn
  FROM sm
),
dx AS (SELECT *, CASE WHEN dp + dn = 0 THEN 0.0 ELSE 100 * abs(dp - dn) / (dp + dn) END AS dx FROM di),
aseed AS (SELECT symbol, avg(dx) AS a FROM dx WHERE i BETWEEN 14 AND 27 GROUP BY symbol HAVING count(*) = 14),
ax AS (
  SELECT dx.symbol, dx.i, aseed.a AS adx FROM dx JOIN aseed USING (symbol) WHERE dx.i = 27
  UNION ALL
  SELECT dx.symbol, dx.i, (13 * ax.adx + dx.dx) / 14 FROM ax JOIN dx ON dx.symbol = ax.symbol AND dx.i = ax.i + 1
)
SELECT tr.symbol, tr.ts, coalesce(ax.adx, 0.0) AS adx,
  CASE WHEN tr.i >= 15 THEN coalesce(dx.dp, 0.0) ELSE 0.0 END AS adx_pos,
  CASE WHEN tr.i >= 15 THEN coalesce(dx.dn, 0.0) ELSE 0.0 END AS adx_neg
FROM tr LEFT JOIN dx ON dx.symbol = tr.symbol AND dx.i = tr.i
LEFT JOIN ax ON ax.symbol = tr.symbol AND ax.i = tr.i
"""
