"""What this package's queries return, stated plainly in DuckDB SQL. The tests compare the two."""

# Every distinct bar with the reason why it is rejected, and the good and the loadable ones. NaN is
# sought in a list because DuckDB can fold ``isnan`` away on Parquet statistics, which omit NaN.
BAR_CTES = r"""
dated_bars AS (
    SELECT DISTINCT *, [open, high, low, close, volume] AS measures,
           CASE WHEN regexp_full_match(left(ts, 10), '\d{4}-\d{2}-\d{2}') AND ts >= '0001'
                THEN try_cast(left(ts, 10) AS DATE) END AS fecha
    FROM price_feed
),
judged_bars AS (
    SELECT *,
           CASE WHEN list_count(measures) < 5 OR list_contains(measures, 'NaN') THEN 'incomplete'
                WHEN ticker IS NULL THEN 'missing_ticker'
                WHEN fecha IS NULL THEN 'bad_date'
                WHEN try_cast(trunc(volume) AS BIGINT) IS NULL THEN 'bad_volume' END AS reason
    FROM dated_bars
),
good_bars AS (
    SELECT bar_id, run_id, fetched_at, ticker, fecha, open, high, low, close,
           try_cast(trunc(volume) AS BIGINT) AS volume
    FROM judged_bars WHERE reason IS NULL
),
accepted_bars AS (
    SELECT * FROM good_bars
    WHERE run_id NOT IN (SELECT run_id FROM judged_bars WHERE reason <> 'incomplete')
)"""

# Every distinct document and entry with its fault, and the good and the loadable observations.
DOCUMENT_CTES = r"""
json_documents AS (
    SELECT DISTINCT doc_id, run_id, fetched_at, series_id,
           CASE WHEN json_valid(payload) THEN payload ELSE '{}' END AS body
    FROM macro_feed
),
documents AS (
    SELECT * EXCLUDE (body), json_extract(body, '$.observations[*]') AS entries,
           CASE WHEN series_id IS NULL THEN 'missing_series'
                WHEN json_type(body, '$.observations') IS DISTINCT FROM 'ARRAY'
                  OR NOT list_has_all(['OBJECT'], json_type(body, '$.observations[*]'))
                THEN 'bad_payload' END AS reason
    FROM json_documents
),
raw_entries AS (
    SELECT doc_id, run_id, fetched_at, series_id, unnest(entries) AS entry,
           generate_subscripts(entries, 1)::INT AS entry_no
    FROM documents WHERE reason IS NULL
),
typed_entries AS (
    SELECT *,
           CASE WHEN regexp_full_match(entry ->> 'date', '\d{4}-\d{2}-\d{2}')
                 AND (entry ->> 'date') >= '0001'
                THEN try_cast(entry ->> 'date' AS DATE) END AS fecha,
           CASE WHEN regexp_full_match(entry ->> 'value', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(entry ->> 'value' AS DOUBLE))
                THEN try_cast(entry ->> 'value' AS DOUBLE) END AS valor
    FROM raw_entries
),
faults AS (
    SELECT doc_id, 0 AS entry_no, run_id, series_id, reason FROM documents WHERE reason IS NOT NULL
    UNION ALL
    SELECT doc_id, entry_no, run_id, series_id, if(fecha IS NULL, 'bad_date', 'bad_value')
    FROM typed_entries
    WHERE fecha IS NULL OR NOT json_exists(entry, '$.value')
       OR (valor IS NULL AND (entry ->> 'value') <> '.')
),
good_observations AS (
    SELECT * EXCLUDE (entry) FROM typed_entries WHERE doc_id NOT IN (SELECT doc_id FROM faults)
),
accepted_observations AS (
    SELECT * FROM good_observations WHERE run_id NOT IN (SELECT run_id FROM faults)
)"""

VALID_BARS_SQL = f"WITH {BAR_CTES} SELECT * EXCLUDE (fetched_at) FROM good_bars"

VALID_OBSERVATIONS_SQL = f"""
WITH {DOCUMENT_CTES}
SELECT doc_id, entry_no, run_id, series_id, fecha, valor FROM good_observations
"""

REJECTED_BARS_SQL = f"""
WITH {BAR_CTES}
SELECT bar_id, run_id, ticker, ts, reason, reason <> 'incomplete' AS fails_run
FROM judged_bars WHERE reason IS NOT NULL
"""

REJECTED_MACRO_RECORDS_SQL = f"WITH {DOCUMENT_CTES} SELECT * FROM faults"

EMPTY_HISTORIES_SQL = """
SELECT DISTINCT run_id, ticker, period, started_at
FROM (SELECT *, unnest(tickers) AS ticker FROM price_runs) asked
ANTI JOIN price_feed USING (run_id, ticker)
WHERE ticker IS NOT NULL
"""

PRICE_RUN_REPORT_SQL = f"""
WITH {BAR_CTES},
counted AS (
    SELECT run_id, count(bar_id) AS bars,
           count(*) FILTER (reason = 'incomplete') AS skipped,
           count(*) FILTER (reason <> 'incomplete') AS invalid
    FROM judged_bars FULL JOIN price_runs USING (run_id)
    GROUP BY run_id
)
SELECT *, if(invalid > 0, 0, bars - skipped) AS rows_submitted,
       CASE WHEN invalid > 0 THEN 'failed' WHEN bars = skipped THEN 'empty' ELSE 'loaded' END
           AS status
FROM counted
"""

MACRO_RUN_REPORT_SQL = f"""
WITH {DOCUMENT_CTES},
counted AS (
    SELECT run_id, count(*) AS documents,
           (SELECT count(DISTINCT doc_id) FROM faults WHERE run_id = d.run_id) AS bad_documents,
           (SELECT count(*) FROM accepted_observations WHERE run_id = d.run_id) AS rows_submitted,
           (SELECT count(*) FROM accepted_observations WHERE run_id = d.run_id AND valor IS NULL)
               AS null_values
    FROM documents d GROUP BY run_id
)
SELECT *, CASE WHEN bad_documents > 0 THEN 'failed' WHEN rows_submitted = 0 THEN 'empty'
               ELSE 'loaded' END AS status
FROM counted
"""
