"""Reference SQL (DuckDB dialect) for the signal evaluation and forecast jobs.

The analog queries here pair every labelled row with its group, the direct
statement of the definition; the jobs compute the same result without pairs.
"""

from barlytics.plans.ingest_sql import CLEAN_BARS_CTE, CLEAN_SIGNALS_CTE

SCORED_CTE = f"""{CLEAN_BARS_CTE}, {CLEAN_SIGNALS_CTE},
lab AS (SELECT symbol, ts, close, lead(close, 7) OVER (PARTITION BY symbol ORDER BY ts) AS future_close FROM clean_bars),
scored AS (
  SELECT g.model, g.symbol, g.ts, g.p_up,
    CASE WHEN g.p_up > 0.5 THEN 1 ELSE 0 END AS prediction, greatest(g.p_up, 1 - g.p_up) AS confidence,
    l.close, l.future_close,
    CASE WHEN l.future_close IS NULL THEN NULL WHEN l.future_close > l.close THEN 1 ELSE 0 END AS target,
    100 * (l.future_close - l.close) / l.close AS price_change_pct
  FROM clean_signals g JOIN lab l ON l.symbol = g.symbol AND l.ts = g.ts
),
labelled AS (SELECT * FROM scored WHERE target IS NOT NULL)"""

SCORE_SIGNALS_SQL = f"WITH {SCORED_CTE} SELECT * FROM scored"

CLASSIFICATION_METRICS_SQL = f"""
WITH {SCORED_CTE},
c AS (SELECT model, count(*) AS rows,
        count(*) FILTER (WHERE target = 1 AND prediction = 1) AS tp,
        count(*) FILTER (WHERE target = 0 AND prediction = 1) AS fp,
        count(*) FILTER (WHERE target = 1 AND prediction = 0) AS fn,
        count(*) FILTER (WHERE target = prediction) AS hits
      FROM labelled GROUP BY model),
p AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c)
SELECT model, rows, hits / rows AS accuracy, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1_score
FROM p
"""

ROC_AUC_SQL = f"""
WITH {SCORED_CTE},
pos AS (SELECT model, p_up FROM labelled WHERE target = 1),
neg AS (SELECT model, p_up FROM labelled WHERE target = 0),
cnt AS (SELECT model, count(*) FILTER (WHERE target = 1) AS positives, count(*) FILTER (WHERE target = 0) AS negatives
        FROM labelled GROUP BY model),
pairs AS (SELECT pos.model, sum(CASE WHEN pos.p_up > neg.p_up THEN 1.0 WHEN pos.p_up = neg.p_up THEN 0.5 ELSE 0 END) AS wins
          FROM pos JOIN neg ON pos.model = neg.model GROUP BY pos.model)
SELECT cnt.model, positives, negatives,
  CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives * negatives) END AS roc_auc
FROM cnt LEFT JOIN pairs USING (model)
"""

CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_CTE},
cells AS (SELECT m.model, t.target, p.prediction
          FROM (SELECT DISTINCT model FROM labelled) m, (VALUES (0), (1)) t(target), (VALUES (0), (1)) p(prediction))
SELECT c.model, c.target, c.prediction, count(l.model) AS rows
FROM cells c LEFT JOIN labelled l ON l.model = c.model AND l.target = c.target AND l.prediction = c.prediction
GROUP BY 1, 2, 3
"""

ACCURACY_BY_CONFIDENCE_SQL = f"""
WITH {SCORED_CTE},
bins AS (SELECT * FROM (VALUES (1, 0.5, 0.6), (2, 0.6, 0.7), (3, 0.7, 0.8), (4, 0.8, 0.9), (5, 0.9, 1.0))
         b(bin, bin_low, bin_high)),
cells AS (SELECT m.model, b.* FROM (SELECT DISTINCT model FROM labelled) m, bins b)
SELECT c.model, c.bin, CAST(c.bin_low AS DOUBLE) AS bin_low, CAST(c.bin_high AS DOUBLE) AS bin_high,
  count(l.model) AS rows,
  CASE WHEN count(l.model) > 0 THEN 100.0 * count(*) FILTER (WHERE l.prediction = l.target) / count(l.model) ELSE 0 END
    AS accuracy
FROM cells c LEFT JOIN labelled l ON l.model = c.model AND l.p_up >= c.bin_low AND l.p_up < c.bin_high
GROUP BY 1, 2, 3, 4
"""

BEST_MODEL_SQL = f"""
WITH a AS ({ROC_AUC_SQL})
SELECT model, roc_auc FROM a WHERE roc_auc IS NOT NULL
ORDER BY roc_auc DESC,
  CASE model WHEN 'random_forest' THEN 1 WHEN 'gradient_boosting' THEN 2 WHEN 'logistic_regression' THEN 3 ELSE 4 END,
  model
LIMIT 1
"""

LATEST_SIGNAL_CTE = f"""{SCORED_CTE},
newest AS (SELECT symbol, max(ts) AS ts FROM clean_bars GROUP BY symbol),
latest AS (
  SELECT p.model, p.symbol, n.ts, b.close, g.p_up,
    CASE WHEN g.p_up IS NULL THEN NULL WHEN g.p_up > 0.5 THEN 1 ELSE 0 END AS prediction,
    greatest(g.p_up, 1 - g.p_up) AS confidence
  FROM (SELECT DISTINCT model, symbol FROM clean_signals) p
  JOIN newest n ON n.symbol = p.symbol
  JOIN clean_bars b ON b.symbol = n.symbol AND b.ts = n.ts
  LEFT JOIN clean_signals g ON g.model = p.model AND g.symbol = p.symbol AND g.ts = n.ts
)"""

LATEST_SIGNAL_SQL = f"WITH {LATEST_SIGNAL_CTE} SELECT * FROM latest"

ANALOG_PAIRS_CTE = f"""{SCORED_CTE},
analog AS (
  SELECT r.model, r.symbol, r.ts, count(a.ts) AS analogs, avg(a.price_change_pct) AS mean_change
  FROM labelled r JOIN labelled a
    ON a.model = r.model AND a.symbol = r.symbol AND a.prediction = r.prediction
   AND abs(a.confidence - r.confidence) <= 0.10
  GROUP BY 1, 2, 3
)"""

ANALOG_MEAN_SQL = f"""
WITH {ANALOG_PAIRS_CTE}
SELECT model, symbol, ts, analogs, coalesce(mean_change, 0.0) AS predicted_change_pct FROM analog
"""

RESIDUALS_CTE = f"""{ANALOG_PAIRS_CTE},
res AS (
  SELECT l.model, l.symbol, l.ts, l.price_change_pct AS actual_change_pct, a.mean_change AS predicted_change_pct,
    l.price_change_pct - a.mean_change AS residual
  FROM labelled l JOIN analog a USING (model, symbol, ts)
  WHERE l.price_change_pct IS NOT NULL AND a.mean_change IS NOT NULL
)"""

RESIDUALS_SQL = f"WITH {RESIDUALS_CTE} SELECT * FROM res"

REGRESSION_METRICS_SQL = f"""
WITH {RESIDUALS_CTE}
SELECT model, count(*) AS rows,
  CASE WHEN var_pop(actual_change_pct) * count(*) <> 0
       THEN 1 - sum(residual * residual) / (var_pop(actual_change_pct) * count(*)) END AS r2,
  avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse
FROM res GROUP BY model
"""

ANALOG_STATS_SQL = f"""
WITH {LATEST_SIGNAL_CTE},
probe AS (SELECT * FROM latest WHERE p_up IS NOT NULL),
m AS (
  SELECT p.model, p.symbol, l.price_change_pct AS v
  FROM probe p JOIN labelled l
    ON l.model = p.model AND l.symbol = p.symbol AND l.prediction = p.prediction
   AND abs(l.confidence - p.confidence) <= 0.10
)
SELECT p.model, p.symbol, count(m.v) AS analogs, avg(m.v) AS mean_change, stddev_samp(m.v) AS std_change,
  quantile_cont(m.v, 0.5) AS median_change, quantile_cont(m.v, 0.25) AS q25_change,
  quantile_cont(m.v, 0.75) AS q75_change
FROM probe p LEFT JOIN m USING (model, symbol)
GROUP BY 1, 2
"""

ANALOG_FALLBACK_SQL = f"""
WITH {SCORED_CTE},
cells AS (SELECT DISTINCT l.model, l.symbol, t.target FROM labelled l, (VALUES (0), (1)) t(target)),
s AS (SELECT model, symbol, target, count(*) AS rows, avg(price_change_pct) AS mean_change,
        stddev_samp(price_change_pct) AS std_change, quantile_cont(price_change_pct, 0.5) AS median_change,
        quantile_cont(price_change_pct, 0.25) AS q25_change, quantile_cont(price_change_pct, 0.75) AS q75_change
      FROM labelled GROUP BY 1, 2, 3)
SELECT c.model, c.symbol, c.target, coalesce(s.rows, 0) AS rows,
  CASE WHEN s.rows IS NULL THEN 0.0 ELSE s.mean_change END AS mean_change,
  CASE WHEN s.rows IS NULL THEN 0.0 ELSE s.std_change END AS std_change,
  CASE WHEN s.rows IS NULL THEN 0.0 ELSE s.median_change END AS median_change,
  CASE WHEN s.rows IS NULL THEN 0.0 ELSE s.q25_change END AS q25_change,
  CASE WHEN s.rows IS NULL THEN 0.0 ELSE s.q75_change END AS q75_change
FROM cells c LEFT JOIN s USING (model, symbol, target)
"""

BUY_AND_HOLD_SQL = f"""
WITH {SCORED_CTE}
SELECT model, symbol, 100 * (arg_max(close, ts) / arg_min(close, ts) - 1) AS buy_hold_return
FROM labelled GROUP BY 1, 2
"""

MODEL_SYMBOL_LEADERBOARD_SQL = f"""
WITH {SCORED_CTE},
c AS (SELECT model, symbol, count(*) AS rows,
        count(*) FILTER (WHERE target = 1 AND prediction = 1) AS tp,
        count(*) FILTER (WHERE target = 0 AND prediction = 1) AS fp,
        count(*) FILTER (WHERE target = 1 AND prediction = 0) AS fn,
        count(*) FILTER (WHERE target = prediction) AS hits,
        count(*) FILTER (WHERE target = 1) AS positives, count(*) FILTER (WHERE target = 0) AS negatives
      FROM labelled GROUP BY model, symbol),
p AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c),
pairs AS (SELECT a.model, a.symbol,
            sum(CASE WHEN a.p_up > b.p_up THEN 1.0 WHEN a.p_up = b.p_up THEN 0.5 ELSE 0 END) AS wins
          FROM labelled a JOIN labelled b ON a.model = b.model AND a.symbol = b.symbol AND a.target = 1 AND b.target = 0
          GROUP BY a.model, a.symbol),
m AS (SELECT p.model, p.symbol, rows, hits / rows AS accuracy, precision, recall,
        CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1_score,
        CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives * negatives) END AS roc_auc
      FROM p LEFT JOIN pairs USING (model, symbol))
SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY roc_auc DESC NULLS LAST, model) AS INTEGER) AS rank
FROM m
"""

ENTRY_SIGNALS_SQL = f"""
WITH {SCORED_CTE},
pos AS (SELECT *, row_number() OVER (PARTITION BY model, symbol ORDER BY ts) - 1 AS j,
          count(*) OVER (PARTITION BY model, symbol) AS n
        FROM labelled)
SELECT pos.model, pos.symbol, g.strategy_id, pos.ts, pos.p_up, pos.close
FROM pos, strategy_grid g
WHERE pos.j <= pos.n - 8 AND pos.prediction = 1 AND pos.p_up >= g.confidence_threshold
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {SCORED_CTE},
c AS (SELECT model, count(*) AS n,
        count(*) FILTER (WHERE target = 1 AND prediction = 1) AS tp,
        count(*) FILTER (WHERE target = 0 AND prediction = 1) AS fp,
        count(*) FILTER (WHERE target = 1 AND prediction = 0) AS fn,
        count(*) FILTER (WHERE target = 0 AND prediction = 0) AS tn
      FROM labelled GROUP BY model),
pr AS (SELECT *,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
         tp + fn AS s1, tn + fp AS s0
       FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
         CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0
      FROM pr)
SELECT model, 'Decrease' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model, 'Increase', p1, r1, f1, s1 FROM f
UNION ALL SELECT model, 'accuracy', NULL, NULL, (tp + tn) / n, n FROM f
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM f
"""
