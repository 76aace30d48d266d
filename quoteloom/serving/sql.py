"""What this package's queries return, stated plainly in DuckDB SQL. The tests compare the two."""

from quoteloom.defaults import BENCHMARK_TICKER, POLICY_RATE_SERIES
from quoteloom.models.sql import (
    LABELLED_MACRO_SQL,
    LABELLED_PRICES_SQL,
    LATEST_QUOTES_SQL,
    STAGED_MACRO_SQL,
    STAGED_PRICES_SQL,
)

LATEST_PRICES_SQL = f"""
SELECT DISTINCT ON (ticker) ticker, display_name, fecha, close, 'USD' AS unit
FROM ({LABELLED_PRICES_SQL}) ORDER BY ticker, fecha DESC
"""

LATEST_INDICATORS_SQL = f"""
SELECT DISTINCT ON (series_id) series_id, display_name, fecha, valor, unit
FROM ({LABELLED_MACRO_SQL}) WHERE valor IS NOT NULL ORDER BY series_id, fecha DESC
"""

LATEST_FX_SQL = f"""
SELECT max(fecha) FILTER (casa = 'oficial') AS oficial_fecha,
       max(venta) FILTER (casa = 'oficial') AS oficial_value,
       max(fecha) FILTER (casa = 'binance') AS binance_fecha,
       max(venta) FILTER (casa = 'binance') AS binance_value,
       max(brecha_pct) FILTER (casa = 'binance') AS brecha_pct
FROM ({LATEST_QUOTES_SQL})
"""

OVERVIEW_DOCUMENT_SQL = f"""
SELECT (SELECT coalesce(list(p ORDER BY ticker), []) FROM ({LATEST_PRICES_SQL}) p) AS prices,
       (SELECT coalesce(list(m ORDER BY series_id), []) FROM ({LATEST_INDICATORS_SQL}) m)
           AS "macro",
       struct_pack(
           oficial := if(oficial_fecha IS NULL, NULL,
                         struct_pack(fecha := oficial_fecha, value := oficial_value)),
           binance := if(binance_fecha IS NULL, NULL,
                         struct_pack(fecha := binance_fecha, value := binance_value)),
           brecha_pct := brecha_pct) AS fx
FROM ({LATEST_FX_SQL})
"""

PRICE_HISTORY_SQL = f"""
{STAGED_PRICES_SQL}
WHERE ticker = '{BENCHMARK_TICKER}' AND fecha BETWEEN DATE '2023-07-03' AND DATE '2024-03-28'
ORDER BY fecha
"""

MACRO_HISTORY_SQL = (
    f"{STAGED_MACRO_SQL} WHERE series_id = '{POLICY_RATE_SERIES}' ORDER BY fecha"
)

LOOKBACK_WINDOWS_SQL = f"""
WITH past AS ({STAGED_PRICES_SQL} WHERE fecha <= DATE '2024-04-19')
SELECT '5d' AS period, * FROM past
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fecha DESC) <= 5
UNION ALL SELECT '3mo', * FROM past WHERE fecha > DATE '2024-01-19'
UNION ALL SELECT '1y', * FROM past WHERE fecha > DATE '2023-04-19'
"""

CHART_SERIES_SQL = f"""
SELECT ticker, display_name, fecha, close FROM ({LABELLED_PRICES_SQL})
QUALIFY dense_rank() OVER (ORDER BY ticker) <= 2
ORDER BY ticker, fecha
"""

REQUESTED_PRICES_SQL = """
SELECT request_id, ticker, fecha, open, high, low, close, volume
FROM (SELECT DISTINCT * FROM price_requests) JOIN prices USING (ticker)
WHERE (desde IS NULL OR fecha >= desde) AND (hasta IS NULL OR fecha <= hasta)
"""

TICKER_EXISTENCE_SQL = """
SELECT DISTINCT request_id, ticker, ticker IN (SELECT ticker FROM prices) AS known
FROM price_requests
"""

PRICE_REQUEST_OUTCOMES_SQL = f"""
SELECT request_id, ticker,
       CASE WHEN count(fecha) > 0 THEN 'ok' WHEN known THEN 'empty' ELSE 'not_found' END AS status,
       count(fecha) AS row_count, min(fecha) AS first_fecha, max(fecha) AS last_fecha
FROM ({TICKER_EXISTENCE_SQL}) LEFT JOIN ({REQUESTED_PRICES_SQL}) USING (request_id, ticker)
GROUP BY request_id, ticker, known
"""

MACRO_REQUEST_OUTCOMES_SQL = """
SELECT request_id, series_id, if(count(fecha) > 0, 'ok', 'not_found') AS status,
       count(fecha) AS row_count
FROM (SELECT DISTINCT * FROM macro_requests) LEFT JOIN macro_observations USING (series_id)
GROUP BY request_id, series_id
"""
