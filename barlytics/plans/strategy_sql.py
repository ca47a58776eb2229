"""Reference SQL (DuckDB dialect) for trade selection and the trade ledger.

The trades are stated as a recursive walk: each trade's exit is found from its
entry, the next trade is the first entry signal after that exit, and capital
is carried from trade to trade.
"""

from barlytics.plans.signals_sql import SCORED_CTE

TRADES_CTE = f"""{SCORED_CTE},
pos AS (SELECT model, symbol, ts, close, p_up, prediction, future_close, price_change_pct,
          row_number() OVER (PARTITION BY model, symbol ORDER BY ts) - 1 AS j,
          count(*) OVER (PARTITION BY model, symbol) AS n
        FROM labelled),
cand AS (SELECT p.model, p.symbol, g.strategy_id, p.j AS e, p.n, p.ts, g.hold_days
         FROM pos p, strategy_grid g
         WHERE p.j <= p.n - 8 AND p.prediction = 1 AND p.p_up >= g.confidence_threshold),
held AS (SELECT c.model, c.symbol, c.strategy_id, c.e, min(d.j) AS due
         FROM cand c JOIN pos d ON d.model = c.model AND d.symbol = c.symbol
           AND d.j > c.e AND d.j <= d.n - 8
           AND epoch_us(d.ts) - epoch_us(c.ts) >= c.hold_days * 86400000000
         GROUP BY c.model, c.symbol, c.strategy_id, c.e),
ex AS (SELECT c.model, c.symbol, c.strategy_id, c.e,
         CASE WHEN c.e = c.n - 8 THEN c.n - 1 WHEN h.due IS NOT NULL THEN h.due ELSE c.n - 8 END AS x,
         CASE WHEN c.e = c.n - 8 THEN 'liquidation' WHEN h.due IS NOT NULL THEN 'held' ELSE 'last_decision' END AS reason
       FROM cand c LEFT JOIN held h USING (model, symbol, strategy_id, e)),
nxt AS (SELECT a.*, (SELECT min(b.e) FROM ex b
                     WHERE b.model = a.model AND b.symbol = a.symbol AND b.strategy_id = a.strategy_id AND b.e > a.x) AS next_e
        FROM ex a),
legs AS (SELECT n.*, pe.close AS entry_price, px.close AS exit_close
         FROM nxt n JOIN pos pe ON pe.model = n.model AND pe.symbol = n.symbol AND pe.j = n.e
         JOIN pos px ON px.model = n.model AND px.symbol = n.symbol AND px.j = n.x),
trades(model, symbol, strategy_id, trade_no, e, x, reason, next_e, capital_before, capital_after) AS (
  SELECT l.model, l.symbol, l.strategy_id, 1, l.e, l.x, l.reason, l.next_e, g.initial_capital,
    g.initial_capital * (1 - g.position_size)
      + g.initial_capital * g.position_size * (1 - g.trading_fee) / l.entry_price * l.exit_close * (1 - g.trading_fee)
  FROM legs l JOIN strategy_grid g USING (strategy_id)
  WHERE l.e = (SELECT min(e) FROM ex WHERE ex.model = l.model AND ex.symbol = l.symbol AND ex.strategy_id = l.strategy_id)
  UNION ALL
  SELECT l.model, l.symbol, l.strategy_id, t.trade_no + 1, l.e, l.x, l.reason, l.next_e, t.capital_after,
    t.capital_after * (1 - g.position_size)
      + t.capital_after * g.position_size * (1 - g.trading_fee) / l.entry_price * l.exit_close * (1 - g.trading_fee)
  FROM trades t JOIN legs l ON l.model = t.model AND l.symbol = t.symbol AND l.strategy_id = t.strategy_id
    AND l.e = t.next_e
  JOIN strategy_grid g ON g.strategy_id = l.strategy_id
)"""

SELECT_TRADES_SQL = f"""
WITH RECURSIVE {TRADES_CTE}
SELECT t.model, t.symbol, t.strategy_id, CAST(t.trade_no AS INTEGER) AS trade_no,
  pe.ts AS entry_date, px.ts AS actual_exit_date, CAST(t.e AS INTEGER) AS entry_row, CAST(t.x AS INTEGER) AS exit_row,
  t.reason AS exit_reason
FROM trades t
JOIN pos pe ON pe.model = t.model AND pe.symbol = t.symbol AND pe.j = t.e
JOIN pos px ON px.model = t.model AND px.symbol = t.symbol AND px.j = t.x
"""

LEDGER_CTE = f"""{TRADES_CTE},
priced AS (
  SELECT t.*, pe.ts AS entry_date, pp.ts AS exit_date, px.ts AS actual_exit_date,
    pe.close AS entry_price, pe.future_close AS exit_price, px.close AS actual_exit_price,
    pe.p_up AS confidence, pe.price_change_pct AS actual_change_pct,
    t.capital_before * g.position_size * (1 - g.trading_fee) / pe.close AS units
  FROM trades t
  JOIN strategy_grid g ON g.strategy_id = t.strategy_id
  JOIN pos pe ON pe.model = t.model AND pe.symbol = t.symbol AND pe.j = t.e
  JOIN pos pp ON pp.model = t.model AND pp.symbol = t.symbol AND pp.j = least(t.e + 7, pe.n - 1)
  JOIN pos px ON px.model = t.model AND px.symbol = t.symbol AND px.j = t.x
),
ledger AS (
  SELECT model, symbol, strategy_id, CAST(trade_no AS INTEGER) AS trade_no, entry_date, exit_date, actual_exit_date,
    entry_price, exit_price, actual_exit_price, confidence, actual_change_pct,
    units * (actual_exit_price - entry_price) AS profit_loss,
    100 * (actual_exit_price - entry_price) / entry_price AS profit_loss_pct,
    capital_after - capital_before AS net_profit_loss, units, capital_after, 'LONG' AS type
  FROM priced
)"""

TRADE_LEDGER_SQL = f"WITH RECURSIVE {LEDGER_CTE} SELECT * FROM ledger"

# Account value on each decision row: the latest trade entered at or before the row decides it.
EQUITY_PARTS = """book AS (SELECT t.model, t.symbol, t.strategy_id, t.e, t.x, t.capital_after,
           t.capital_before * g.position_size * (1 - g.trading_fee) / pe.close AS units,
           t.capital_before * (1 - g.position_size) AS cash
         FROM trades t JOIN strategy_grid g ON g.strategy_id = t.strategy_id
         JOIN pos pe ON pe.model = t.model AND pe.symbol = t.symbol AND pe.j = t.e),
dec AS (SELECT p.model, p.symbol, g.strategy_id, g.initial_capital, p.j, p.ts, p.close
        FROM pos p, strategy_grid g WHERE p.j <= p.n - 8),
latest AS (SELECT d.*, (SELECT max(b.e) FROM book b
                        WHERE b.model = d.model AND b.symbol = d.symbol AND b.strategy_id = d.strategy_id
                          AND b.e <= d.j) AS le
           FROM dec d),
equity AS (SELECT l.model, l.symbol, l.strategy_id, l.ts, l.initial_capital,
             CASE WHEN l.le IS NULL THEN l.initial_capital
                  WHEN l.j < b.x THEN b.cash + b.units * l.close
                  ELSE b.capital_after END AS portfolio_value
           FROM latest l LEFT JOIN book b
             ON b.model = l.model AND b.symbol = l.symbol AND b.strategy_id = l.strategy_id AND b.e = l.le)"""

EQUITY_CTE = f"{TRADES_CTE},\n{EQUITY_PARTS}"

# Running peak of the account value per key.
PEAKS_PART = """peaks AS (SELECT *, max(portfolio_value) OVER (PARTITION BY model, symbol, strategy_id ORDER BY ts
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
          FROM equity)"""

EQUITY_CURVE_SQL = f"""
WITH RECURSIVE {EQUITY_CTE}
SELECT model, symbol, strategy_id, ts, portfolio_value FROM equity
"""

CUMULATIVE_RETURN_SQL = f"""
WITH RECURSIVE {EQUITY_CTE}
SELECT model, symbol, strategy_id, ts, 100 * (portfolio_value / initial_capital - 1) AS cumulative_return FROM equity
"""

DRAWDOWN_SQL = f"""
WITH RECURSIVE {EQUITY_CTE},
{PEAKS_PART}
SELECT model, symbol, strategy_id, ts, peak, 100 * (portfolio_value - peak) / peak AS drawdown FROM peaks
"""

# Trade counts and means for every key with a decision row, with or without trades.
STATS_PARTS = """series_keys AS (SELECT DISTINCT p.model, p.symbol, g.strategy_id
                FROM pos p, strategy_grid g WHERE p.j <= p.n - 8),
per_key AS (SELECT model, symbol, strategy_id, count(*) AS total_trades,
              count(*) FILTER (WHERE profit_loss > 0) AS wins, count(*) FILTER (WHERE profit_loss <= 0) AS losses,
              avg(profit_loss) FILTER (WHERE profit_loss > 0) AS avg_win,
              avg(profit_loss) FILTER (WHERE profit_loss <= 0) AS avg_loss,
              arg_max(capital_after, trade_no) AS final_capital
            FROM ledger GROUP BY model, symbol, strategy_id),
stats AS (SELECT k.model, k.symbol, k.strategy_id, coalesce(total_trades, 0) AS total_trades,
            coalesce(wins, 0) AS wins, coalesce(losses, 0) AS losses,
            CASE WHEN coalesce(total_trades, 0) > 0 THEN 100.0 * wins / total_trades ELSE 0 END AS win_rate,
            coalesce(avg_win, 0) AS avg_win, coalesce(avg_loss, 0) AS avg_loss,
            CASE WHEN coalesce(avg_loss, 0) <> 0 THEN abs(coalesce(avg_win, 0) / avg_loss) END AS payoff_ratio,
            final_capital
          FROM series_keys k LEFT JOIN per_key a USING (model, symbol, strategy_id))"""

TRADE_STATS_SQL = f"""
WITH RECURSIVE {LEDGER_CTE},
{STATS_PARTS}
SELECT model, symbol, strategy_id, total_trades, wins, losses, win_rate, avg_win, avg_loss, payoff_ratio FROM stats
"""

SUMMARY_CTE = f"""{LEDGER_CTE},
{EQUITY_PARTS},
{PEAKS_PART},
{STATS_PARTS},
worst AS (SELECT model, symbol, strategy_id, min(100 * (portfolio_value - peak) / peak) AS max_drawdown
          FROM peaks GROUP BY model, symbol, strategy_id),
bh AS (SELECT model, symbol, 100 * (arg_max(close, ts) / arg_min(close, ts) - 1) AS buy_hold_return
       FROM labelled GROUP BY model, symbol),
base AS (SELECT s.model, s.symbol, s.strategy_id, coalesce(s.final_capital, g.initial_capital) AS final_capital,
           100 * (coalesce(s.final_capital, g.initial_capital) / g.initial_capital - 1) AS total_return,
           CASE WHEN s.total_trades > 0 THEN bh.buy_hold_return ELSE 0 END AS buy_hold_return,
           s.total_trades, s.win_rate, coalesce(w.max_drawdown, 0) AS max_drawdown
         FROM stats s JOIN strategy_grid g ON g.strategy_id = s.strategy_id
         LEFT JOIN bh ON bh.model = s.model AND bh.symbol = s.symbol
         LEFT JOIN worst w ON w.model = s.model AND w.symbol = s.symbol AND w.strategy_id = s.strategy_id),
summary AS (SELECT model, symbol, strategy_id, final_capital, total_return, buy_hold_return,
              total_return - buy_hold_return AS alpha, total_trades, win_rate, max_drawdown FROM base)"""

STRATEGY_SUMMARY_SQL = f"WITH RECURSIVE {SUMMARY_CTE} SELECT * FROM summary"

BEST_STRATEGY_SQL = f"""
WITH RECURSIVE {SUMMARY_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY model, symbol ORDER BY round(total_return, 9) DESC, strategy_id) AS r,
             count(*) OVER (PARTITION BY model, symbol) AS strategies
           FROM summary)
SELECT model, symbol, strategy_id, total_return, alpha, total_trades, max_drawdown, strategies FROM ranked WHERE r = 1
"""

FIRST_TRADES_SQL = f"""
WITH RECURSIVE {LEDGER_CTE}
SELECT model, symbol, strategy_id, trade_no, entry_date, entry_price, exit_price, profit_loss, profit_loss_pct, confidence
FROM ledger WHERE trade_no <= 10
"""

TRADE_MARKERS_SQL = f"""
WITH RECURSIVE {LEDGER_CTE}
SELECT model, symbol, strategy_id, trade_no, 'entry' AS marker, entry_date AS ts, entry_price AS price, profit_loss,
  CASE WHEN profit_loss > 0 THEN 'win' ELSE 'loss' END AS outcome
FROM ledger
UNION ALL
SELECT model, symbol, strategy_id, trade_no, 'exit' AS marker, exit_date AS ts, exit_price AS price, profit_loss,
  CASE WHEN profit_loss > 0 THEN 'win' ELSE 'loss' END AS outcome
FROM ledger
"""

TRADE_RETURN_HISTOGRAM_SQL = f"""
WITH RECURSIVE {LEDGER_CTE},
span AS (SELECT model, symbol, strategy_id, min(profit_loss_pct) AS lo, max(profit_loss_pct) AS hi
         FROM ledger GROUP BY model, symbol, strategy_id),
edges AS (SELECT model, symbol, strategy_id,
            CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi
          FROM span),
widths AS (SELECT *, (hi - lo) / 20 AS w FROM edges),
binned AS (SELECT l.model, l.symbol, l.strategy_id,
             least(CAST(floor((l.profit_loss_pct - r.lo) / r.w) AS INTEGER) + 1, 20) AS bin, count(*) AS rows
           FROM ledger l JOIN widths r USING (model, symbol, strategy_id)
           GROUP BY l.model, l.symbol, l.strategy_id, bin),
grid AS (SELECT r.*, CAST(b.bin AS INTEGER) AS bin FROM widths r, range(1, 21) b(bin))
SELECT g.model, g.symbol, g.strategy_id, g.bin, g.lo + (g.bin - 1) * g.w AS bin_low,
  CASE WHEN g.bin = 20 THEN g.hi ELSE g.lo + g.bin * g.w END AS bin_high, coalesce(b.rows, 0) AS rows
FROM grid g LEFT JOIN binned b
  ON b.model = g.model AND b.symbol = g.symbol AND b.strategy_id = g.strategy_id AND b.bin = g.bin
"""
