"""What this package's queries return, stated plainly in DuckDB SQL. The tests compare the two."""

from quoteloom.models.sql import READINGS_SQL
from quoteloom.plans.sql import (
    post_load_sql,
    upserted_observations_sql,
    upserted_prices_sql,
)
from quoteloom.serving.sql import PRICE_REQUEST_OUTCOMES_SQL
from quoteloom.sources.sql import BAR_CTES, DOCUMENT_CTES

STREAMED_PRICES_SQL = f"WITH {BAR_CTES} {upserted_prices_sql('good_bars')}"

STREAMED_OBSERVATIONS_SQL = (
    f"WITH {DOCUMENT_CTES} {upserted_observations_sql('good_observations')}"
)

LIVE_OVERVIEW_SQL = post_load_sql(
    f"""
    SELECT DISTINCT ON (metric_type, metric_key) * FROM ({READINGS_SQL})
    ORDER BY fecha DESC, value DESC, secondary_value DESC NULLS LAST
    """,
    "good_bars",
    "good_observations",
)

REVISION_ALERTS_SQL = f"""
WITH {BAR_CTES}
SELECT bar_id, ticker, fecha, fetched_at, prices.close AS stored_close, good_bars.close AS new_close
FROM good_bars JOIN prices USING (ticker, fecha)
WHERE prices.close <> good_bars.close
"""

FEED_HEALTH_SQL = f"""
WITH {BAR_CTES}
SELECT time_bucket(INTERVAL 1 HOUR, f.fetched_at, 'UTC') AS hour_start,
       count(DISTINCT bar_id) AS bars, count(*) - count(DISTINCT bar_id) AS redelivered,
       count(DISTINCT f.ticker) AS tickers,
       count(DISTINCT bar_id) FILTER (reason = 'incomplete') AS incomplete,
       count(DISTINCT bar_id) FILTER (reason <> 'incomplete') AS invalid
FROM price_feed f JOIN judged_bars USING (bar_id)
GROUP BY hour_start
"""

LOOKUP_OUTCOMES_SQL = f"""
SELECT (requested_at AT TIME ZONE 'UTC')::DATE AS request_date, status,
       count(DISTINCT request_id) AS requests
FROM price_requests JOIN ({PRICE_REQUEST_OUTCOMES_SQL}) USING (request_id)
GROUP BY ALL
"""
