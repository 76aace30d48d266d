"""What this package's queries return, stated plainly in DuckDB SQL. The tests compare the two."""

from quoteloom.plans.sql import upserted_observations_sql, upserted_prices_sql
from quoteloom.sources.sql import BAR_CTES, DOCUMENT_CTES

CHANGE_SET_SQL = f"""
WITH {BAR_CTES}
SELECT DISTINCT ON (ticker, fecha) ticker, fecha,
       CASE WHEN p.ticker IS NULL THEN 'insert'
            WHEN (p.open, p.high, p.low, p.close, p.volume)
               = (b.open, b.high, b.low, b.close, b.volume) THEN 'unchanged'
            ELSE 'update' END AS change_type,
       run_id, p.close AS old_close, b.close AS new_close
FROM accepted_bars b LEFT JOIN prices p USING (ticker, fecha)
ORDER BY fetched_at DESC, bar_id DESC
"""

BAR_VERSIONS_SQL = f"""
WITH {BAR_CTES},
starts AS (
    SELECT *, coalesce(fetched_at, ingested_at) AS valid_from
    FROM (FROM prices UNION ALL BY NAME FROM good_bars)
    QUALIFY (open, high, low, close, volume) IS DISTINCT FROM lag((open, high, low, close, volume))
        OVER (PARTITION BY ticker, fecha ORDER BY fetched_at NULLS FIRST, bar_id)
)
SELECT ticker, fecha, (row_number() OVER line)::INT AS version_no, open, high, low, close, volume,
       valid_from, lead(valid_from) OVER line AS valid_to
FROM starts
WINDOW line AS (PARTITION BY ticker, fecha ORDER BY fetched_at NULLS FIRST, bar_id)
"""

_OBSERVATION_HISTORY_CTES = f"""
{DOCUMENT_CTES},
lines AS (
    SELECT *, row_number() OVER line AS place,
           place > 1 AND valor IS DISTINCT FROM lag(valor) OVER line AS revises
    FROM (FROM macro_observations UNION ALL BY NAME FROM good_observations)
    WINDOW line AS (PARTITION BY series_id, fecha ORDER BY fetched_at NULLS FIRST, doc_id, entry_no)
)"""

OBSERVATION_VERSIONS_SQL = f"""
WITH {_OBSERVATION_HISTORY_CTES}
SELECT series_id, fecha, (row_number() OVER line)::INT AS version_no, valor,
       coalesce(fetched_at, ingested_at) AS valid_from, lead(fetched_at) OVER line AS valid_to
FROM lines WHERE place = 1 OR revises
WINDOW line AS (PARTITION BY series_id, fecha ORDER BY place)
"""

REVISION_SUMMARY_SQL = f"""
WITH {_OBSERVATION_HISTORY_CTES}
SELECT series_id, fecha, count(*) FILTER (revises) AS revisions,
       first(valor ORDER BY place) AS first_valor, last(valor ORDER BY place) AS last_valor,
       max(fetched_at) FILTER (revises) AS last_revised_at
FROM lines GROUP BY series_id, fecha HAVING revisions > 0
"""

POINT_IN_TIME_VALUES_SQL = f"""
WITH {_OBSERVATION_HISTORY_CTES},
requests AS (SELECT DISTINCT * FROM macro_requests),
known AS (
    SELECT request_id, fecha, arg_max_null(valor, place) AS valor
    FROM requests JOIN lines USING (series_id)
    WHERE fetched_at IS NULL OR fetched_at <= requested_at
    GROUP BY request_id, fecha
)
SELECT request_id, series_id, max(fecha) AS fecha, arg_max(valor, fecha) AS valor
FROM requests LEFT JOIN (FROM known WHERE valor IS NOT NULL) USING (request_id)
GROUP BY request_id, series_id
"""

WITHDRAWN_OBSERVATIONS_SQL = f"""
WITH {DOCUMENT_CTES},
newest AS (
    SELECT DISTINCT ON (series_id) series_id, doc_id, min(fecha) AS first, max(fecha) AS last
    FROM good_observations GROUP BY series_id, doc_id, fetched_at
    ORDER BY fetched_at DESC, doc_id DESC
)
SELECT series_id, fecha, valor, doc_id
FROM macro_observations JOIN newest USING (series_id)
ANTI JOIN good_observations USING (doc_id, fecha)
WHERE fecha BETWEEN first AND last
"""

UNAPPLIED_VALUES_SQL = f"""
WITH {BAR_CTES}, {DOCUMENT_CTES}
SELECT 'price' AS feed, ticker AS key, fecha,
       if(p.ticker IS NULL, 'missing', 'outdated') AS problem,
       run_id, b.close AS held_value, p.close AS loaded_value
FROM (SELECT DISTINCT ON (ticker, fecha) * FROM good_bars ORDER BY fetched_at DESC, bar_id DESC) b
LEFT JOIN ({upserted_prices_sql("accepted_bars")}) p USING (ticker, fecha)
WHERE run_id NOT IN (SELECT run_id FROM accepted_bars)
  AND (b.open, b.high, b.low, b.close, b.volume)
      IS DISTINCT FROM (p.open, p.high, p.low, p.close, p.volume)
UNION ALL
SELECT 'macro', series_id, fecha, if(o.series_id IS NULL, 'missing', 'outdated'),
       run_id, e.valor, o.valor
FROM (SELECT DISTINCT ON (series_id, fecha) * FROM good_observations
      ORDER BY fetched_at DESC, doc_id DESC, entry_no DESC) e
LEFT JOIN ({upserted_observations_sql("accepted_observations")}) o USING (series_id, fecha)
WHERE run_id IN (SELECT run_id FROM faults)
  AND (o.series_id IS NULL OR e.valor IS DISTINCT FROM o.valor)
"""
