"""What this package's queries return, stated plainly in DuckDB SQL. The tests compare the two."""

from quoteloom.analytics.sql import RETURNS_CTE
from quoteloom.models.sql import READINGS_SQL
from quoteloom.sources.sql import BAR_CTES

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS relation, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS failures
        FROM {table}"""
    for table, columns in {
        "price_feed": ["ticker", "ts", "open", "high", "low", "close", "volume"],
        "macro_feed": ["series_id", "payload"],
        "exchange_rates": ["fecha", "casa"],
        "asset_catalog": ["ticker"],
        "indicator_catalog": ["series_id"],
    }.items()
    for column in columns
)

DUPLICATE_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS relation, '{column}' AS column_name,
               {column}::VARCHAR AS repeated_value, count(*) AS n_records
        FROM {table} GROUP BY {column} HAVING count({column}) > 1"""
    for table, column in {
        "asset_catalog": "ticker",
        "indicator_catalog": "series_id",
        "price_feed": "bar_id",
        "macro_feed": "doc_id",
    }.items()
)

UNACCEPTED_VALUES_SQL = """
SELECT 'exchange_rates' AS relation, 'casa' AS column_name, casa AS bad_value, count(*) AS n_records
FROM exchange_rates WHERE casa NOT IN ('oficial', 'binance') GROUP BY casa
UNION ALL
SELECT 'asset_catalog', 'asset_type', asset_type, count(*)
FROM asset_catalog WHERE asset_type NOT IN ('equity_index', 'crypto', 'commodity')
GROUP BY asset_type
"""

ORPHAN_ROWS_SQL = """
SELECT 'prices' AS relation, ticker AS orphan_key, fecha
FROM prices ANTI JOIN asset_catalog USING (ticker)
UNION ALL
SELECT 'macro_observations', series_id, fecha
FROM macro_observations ANTI JOIN indicator_catalog USING (series_id)
"""

DUPLICATE_QUOTES_SQL = """
SELECT casa, fecha, count(*) AS n_records FROM exchange_rates GROUP BY ALL HAVING count(*) > 1
"""

DUPLICATE_BATCH_KEYS_SQL = f"""
WITH {BAR_CTES}
SELECT run_id, ticker, fecha, count(*) AS n_bars,
       count(DISTINCT (open, high, low, close, volume)) > 1 AS conflicting
FROM good_bars GROUP BY run_id, ticker, fecha HAVING count(*) > 1
"""

BAR_INCONSISTENCIES_SQL = """
SELECT * FROM (
    SELECT ticker, fecha,
           unnest(CASE WHEN isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
                  THEN [if(high < low, 'high_below_low', NULL),
                        if(open < low OR open > high, 'open_outside_range', NULL),
                        if(close < low OR close > high, 'close_outside_range', NULL),
                        if(least(open, high, low, close) <= 0, 'non_positive_price', NULL),
                        if(volume < 0, 'negative_volume', NULL)]
                  ELSE ['non_finite_price'] END) AS problem
    FROM prices
) WHERE problem IS NOT NULL
"""

PRICE_SPIKES_SQL = f"""
WITH {RETURNS_CTE},
centres AS (
    SELECT ticker, median(log_return) AS centre FROM returns GROUP BY ticker HAVING count(*) >= 20
),
spreads AS (
    SELECT ticker, centre, 1.4826 * median(abs(log_return - centre)) AS spread
    FROM returns JOIN centres USING (ticker) GROUP BY ticker, centre
)
SELECT ticker, fecha, close, log_return, (log_return - centre) / spread AS score
FROM returns JOIN spreads USING (ticker) WHERE spread > 0 AND abs(score) > 6
"""

STALENESS_SQL = f"""
WITH gaps AS (
    SELECT *, fecha - lag(fecha) OVER (PARTITION BY metric_type, metric_key ORDER BY fecha) AS gap
    FROM (SELECT DISTINCT metric_type, metric_key, fecha FROM ({READINGS_SQL}))
),
ages AS (
    SELECT metric_type, metric_key, max(fecha) AS last_fecha,
           (max(max(fecha)) OVER (PARTITION BY metric_type) - max(fecha))::INT AS age_days,
           median(gap)::DOUBLE AS usual_gap_days
    FROM gaps GROUP BY metric_type, metric_key
)
SELECT *, age_days > 7 AND age_days > 3 * coalesce(usual_gap_days, 0) AS stale FROM ages
"""

CALENDAR_GAPS_SQL = """
SELECT *, (next_fecha - after_fecha - 1)::INT AS missing_days,
       len([step FOR step IN range(1, next_fecha - after_fecha)
            IF isodow(after_fecha + step::INT) <= 5])::INT AS missing_weekdays
FROM (SELECT ticker, fecha AS after_fecha,
             lead(fecha) OVER (PARTITION BY ticker ORDER BY fecha) AS next_fecha
      FROM prices)
WHERE next_fecha - after_fecha > 4
"""

CONSECUTIVE_NULLS_SQL = """
SELECT gap.series_id, min(gap.fecha) AS first_fecha, max(gap.fecha) AS last_fecha,
       count(*) AS n_missing, known.valor AS valor_before,
       max(gap.fecha) = (SELECT max(fecha) FROM macro_observations WHERE series_id = gap.series_id)
           AS still_open
FROM (FROM macro_observations WHERE valor IS NULL) gap
ASOF LEFT JOIN (FROM macro_observations WHERE valor IS NOT NULL) known
  ON gap.series_id = known.series_id AND gap.fecha > known.fecha
GROUP BY gap.series_id, known.fecha, known.valor
"""
