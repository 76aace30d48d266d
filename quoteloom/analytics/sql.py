"""What this package's queries return, stated plainly in DuckDB SQL. The tests compare the two."""

from quoteloom.defaults import BENCHMARK_TICKER, POLICY_RATE_SERIES
from quoteloom.models.sql import ASSET_DIMENSION_SQL

DAILY_RETURNS_SQL = """
SELECT ticker, fecha, close, lag(fecha) OVER history AS prev_fecha,
       close / lag(close) OVER history - 1 AS simple_return,
       ln(close / lag(close) OVER history) AS log_return
FROM prices WHERE isfinite(close) AND close > 0
WINDOW history AS (PARTITION BY ticker ORDER BY fecha)
"""

RETURNS_CTE = (
    f"returns AS (SELECT * FROM ({DAILY_RETURNS_SQL}) WHERE prev_fecha IS NOT NULL)"
)

RESAMPLED_BARS_SQL = """
SELECT grain, ticker, date_trunc(grain, fecha)::DATE AS period_start,
       first(open ORDER BY fecha) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY fecha) AS close, try_cast(sum(volume) AS BIGINT) AS volume,
       count(*) AS n_bars
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM prices)
GROUP BY ALL
"""

ROLLING_STATS_SQL = f"""
SELECT ticker, fecha,
       if(count(close) OVER last_20 = 20, avg(close) OVER last_20, NULL) AS sma_20,
       if(count(close) OVER last_50 = 50, avg(close) OVER last_50, NULL) AS sma_50,
       if(count(log_return) OVER last_20 = 20, stddev_samp(log_return) OVER last_20, NULL)
           AS volatility_20,
       max(close) OVER last_year AS high_52w, min(close) OVER last_year AS low_52w
FROM ({DAILY_RETURNS_SQL})
WINDOW last_20 AS (PARTITION BY ticker ORDER BY fecha ROWS 19 PRECEDING),
       last_50 AS (PARTITION BY ticker ORDER BY fecha ROWS 49 PRECEDING),
       last_year AS (PARTITION BY ticker ORDER BY fecha RANGE INTERVAL 363 DAYS PRECEDING)
"""

MAX_DRAWDOWNS_SQL = f"""
WITH closes AS (
    SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY fecha) AS peak
    FROM ({DAILY_RETURNS_SQL})
),
troughs AS (
    SELECT DISTINCT ON (ticker) ticker, peak, close / peak - 1 AS max_drawdown,
           if(max_drawdown < 0, fecha, NULL) AS trough_fecha
    FROM closes ORDER BY max_drawdown, fecha
)
SELECT ticker, max_drawdown,
       min(fecha) FILTER (fecha < trough_fecha AND close = troughs.peak) AS peak_fecha,
       trough_fecha,
       min(fecha) FILTER (fecha > trough_fecha AND close >= troughs.peak) AS recovery_fecha
FROM troughs JOIN closes USING (ticker)
GROUP BY ticker, max_drawdown, trough_fecha
"""

EWMA_VOLATILITY_SQL = f"""
WITH {RETURNS_CTE}
SELECT ticker, fecha, log_return,
       sqrt(list_reduce(list(log_return ** 2) OVER (PARTITION BY ticker ORDER BY fecha),
                        lambda variance, squared: 0.94 * variance + 0.06 * squared)) AS volatility
FROM returns
"""

MARKET_BETAS_SQL = f"""
WITH {RETURNS_CTE},
pairs AS (
    SELECT asset.ticker, asset.log_return AS y, market.log_return AS x
    FROM returns asset JOIN returns market USING (fecha)
    WHERE market.ticker = '{BENCHMARK_TICKER}' AND asset.ticker <> market.ticker
)
SELECT ticker, count(*) AS n_days, avg(y) - covar_pop(y, x) / var_pop(x) * avg(x) AS alpha,
       covar_pop(y, x) / var_pop(x) AS beta,
       if(count(DISTINCT y) > 1, corr(y, x) ** 2, NULL) AS r_squared
FROM pairs GROUP BY ticker HAVING count(*) >= 30 AND count(DISTINCT x) > 1
"""

TOP_MOVERS_SQL = f"""
WITH {RETURNS_CTE}
SELECT fecha, if(simple_return > 0, 'up', 'down') AS direction,
       row_number() OVER (
           PARTITION BY fecha, direction ORDER BY abs(simple_return) DESC, ticker)::INT AS place,
       ticker, close, simple_return
FROM returns WHERE simple_return <> 0
QUALIFY place <= 5
"""

BREADTH_SQL = f"""
WITH {RETURNS_CTE},
daily AS (
    SELECT asset_type, fecha, count(*) FILTER (simple_return > 0) AS advancers,
           count(*) FILTER (simple_return < 0) AS decliners,
           count(*) FILTER (simple_return = 0) AS unchanged, median(simple_return) AS median_return
    FROM returns JOIN ({ASSET_DIMENSION_SQL}) USING (ticker)
    GROUP BY ALL
)
SELECT *, (sum(advancers - decliners) OVER (PARTITION BY asset_type ORDER BY fecha))::BIGINT
              AS advance_decline_line
FROM daily
"""

_QUOTES_CTE = """
quotes AS (
    SELECT DISTINCT ON (casa, fecha) casa, fecha, venta, brecha_pct
    FROM exchange_rates
    WHERE casa IS NOT NULL AND fecha IS NOT NULL AND isfinite(venta) AND venta > 0
    ORDER BY venta DESC, brecha_pct DESC NULLS LAST
)"""

CLOSES_IN_BOLIVIANOS_SQL = f"""
WITH {_QUOTES_CTE}
SELECT ticker, p.fecha, close, o.fecha AS oficial_fecha, close * o.venta AS close_oficial,
       b.fecha AS binance_fecha, close * b.venta AS close_binance
FROM prices p
ASOF LEFT JOIN (FROM quotes WHERE casa = 'oficial') o ON p.fecha >= o.fecha
ASOF LEFT JOIN (FROM quotes WHERE casa = 'binance') b ON p.fecha >= b.fecha
"""

VENUE_PREMIUMS_SQL = f"""
WITH {_QUOTES_CTE}
SELECT q.*, o.fecha AS oficial_fecha, o.venta AS oficial_venta,
       100 * (q.venta / o.venta - 1) AS premium_pct
FROM (FROM quotes WHERE casa <> 'oficial') q
ASOF LEFT JOIN (FROM quotes WHERE casa = 'oficial') o ON q.fecha >= o.fecha
"""

_FINITE_OBSERVATIONS_CTE = """
finite AS (SELECT series_id, fecha, valor FROM macro_observations WHERE isfinite(valor))"""

CLOSES_WITH_INDICATOR_SQL = f"""
WITH {_FINITE_OBSERVATIONS_CTE},
indicator AS (
    SELECT fecha AS macro_fecha, valor, valor - lag(valor) OVER (ORDER BY fecha) AS valor_change
    FROM finite WHERE series_id = '{POLICY_RATE_SERIES}'
)
SELECT ticker, fecha, close, indicator.*
FROM prices ASOF LEFT JOIN indicator ON fecha >= macro_fecha
"""

MONTHLY_PANEL_SQL = f"""
WITH {_FINITE_OBSERVATIONS_CTE},
months AS (
    SELECT series_id,
           unnest(generate_series(
               date_trunc('month', min(fecha)), max(fecha), INTERVAL 1 MONTH))::DATE AS month_start
    FROM finite GROUP BY series_id
),
means AS (
    SELECT series_id, date_trunc('month', fecha)::DATE AS month_start, count(*) AS n,
           avg(valor) AS mean_valor
    FROM finite GROUP BY ALL
)
SELECT m.series_id, month_start, coalesce(n, 0) AS n_values, mean_valor,
       fecha AS last_fecha, valor AS last_valor
FROM (FROM months LEFT JOIN means USING (series_id, month_start)) m
ASOF JOIN finite f ON m.series_id = f.series_id AND last_day(month_start) >= fecha
"""

YEAR_OVER_YEAR_SQL = f"""
WITH {_FINITE_OBSERVATIONS_CTE}
SELECT DISTINCT ON (own.series_id, own.fecha)
       own.*, base.fecha AS base_fecha, base.valor AS base_valor,
       own.valor - base.valor AS abs_change,
       100 * (own.valor - base.valor) / nullif(abs(base.valor), 0) AS pct_change
FROM finite own
LEFT JOIN finite base ON own.series_id = base.series_id
 AND base.fecha BETWEEN own.fecha - INTERVAL 1 YEAR - INTERVAL 7 DAY AND own.fecha - INTERVAL 1 YEAR
ORDER BY base.fecha DESC
"""
