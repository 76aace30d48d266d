"""DuckDB SQL reference implementations of this package's queries, used to verify them in tests."""

STAGED_PRICES_SQL = "SELECT ticker, fecha, open, high, low, close, volume FROM prices"

STAGED_MACRO_SQL = "SELECT series_id, fecha, valor FROM macro_observations"

STAGED_FX_RATES_SQL = (
    "SELECT fecha, casa, compra, venta, brecha_pct, imputado FROM exchange_rates"
)

ASSET_DIMENSION_SQL = """
SELECT ticker, coalesce(min(asset_type), 'unknown') AS asset_type,
       coalesce(min(display_name), ticker) AS display_name
FROM (SELECT DISTINCT ticker FROM prices) LEFT JOIN asset_catalog USING (ticker)
GROUP BY ticker
"""

INDICATOR_DIMENSION_SQL = """
SELECT series_id, coalesce(min(display_name), series_id) AS display_name,
       coalesce(min(unit), 'unknown') AS unit
FROM (SELECT DISTINCT series_id FROM macro_observations)
LEFT JOIN indicator_catalog USING (series_id)
GROUP BY series_id
"""

PRICE_FACT_SQL = f"""
SELECT md5(ticker || '-' || fecha::VARCHAR) AS price_key, * FROM ({STAGED_PRICES_SQL})
"""

MACRO_FACT_SQL = f"""
SELECT md5(series_id || '-' || fecha::VARCHAR) AS indicator_key, * FROM ({STAGED_MACRO_SQL})
"""

LABELLED_PRICES_SQL = f"""
SELECT ticker, fecha, asset_type, display_name, open, high, low, close, volume
FROM prices JOIN ({ASSET_DIMENSION_SQL}) USING (ticker)
"""

LABELLED_MACRO_SQL = f"""
SELECT series_id, fecha, display_name, unit, valor
FROM macro_observations JOIN ({INDICATOR_DIMENSION_SQL}) USING (series_id)
"""

LATEST_QUOTES_SQL = r"""
SELECT casa,
       CASE casa
           WHEN 'oficial' THEN 'Dólar oficial (Bolivia)'
           WHEN 'binance' THEN 'Dólar paralelo / Binance (Bolivia)'
           ELSE concat(array_to_string(
               [upper(piece[1]) || piece[2:]
                FOR piece IN regexp_extract_all(lower(casa), '[\pL\pN]+|[^\pL\pN]+')],
               ''), ' (Bolivia)')
       END AS metric_label,
       fecha, venta, brecha_pct
FROM exchange_rates
WHERE casa IS NOT NULL AND fecha IS NOT NULL AND venta IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY casa ORDER BY fecha DESC, venta DESC, brecha_pct DESC NULLS LAST) = 1
"""

MARKET_OVERVIEW_SQL = f"""
(SELECT DISTINCT ON (ticker)
        'price' AS metric_type, ticker AS metric_key, display_name AS metric_label, fecha,
        close AS value, NULL::DOUBLE AS secondary_value, 'USD' AS unit
 FROM ({LABELLED_PRICES_SQL}) ORDER BY fecha DESC)
UNION ALL
(SELECT DISTINCT ON (series_id) 'macro', series_id, display_name, fecha, valor, NULL, unit
 FROM ({LABELLED_MACRO_SQL}) WHERE valor IS NOT NULL ORDER BY fecha DESC)
UNION ALL
SELECT 'fx', *, 'BOB' FROM ({LATEST_QUOTES_SQL})
"""

# All rows eligible for the market overview, aliased to its column names.
READINGS_SQL = """
SELECT 'price' AS metric_type, ticker AS metric_key, fecha, close AS value,
       NULL::DOUBLE AS secondary_value
FROM prices
UNION ALL
SELECT 'macro', series_id, fecha, valor, NULL FROM macro_observations WHERE valor IS NOT NULL
UNION ALL
SELECT 'fx', casa, fecha, venta, brecha_pct FROM exchange_rates
WHERE casa IS NOT NULL AND fecha IS NOT NULL AND venta IS NOT NULL
"""

MONTH_END_SNAPSHOTS_SQL = f"""
WITH month_ends AS (
    SELECT last_day(DATE '2023-04-01' + to_months(step::INT)) AS snapshot_date
    FROM range(13) steps(step)
)
SELECT * FROM month_ends JOIN ({READINGS_SQL}) ON fecha <= snapshot_date
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, metric_type, metric_key
    ORDER BY fecha DESC, value DESC, secondary_value DESC NULLS LAST) = 1
"""
