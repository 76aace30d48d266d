"""What this package's queries return, stated plainly in DuckDB SQL. The tests compare the two."""

from quoteloom.models import sql as models
from quoteloom.sources.sql import BAR_CTES, DOCUMENT_CTES


def upserted_prices_sql(bars: str) -> str:
    """The stored prices after upserting the named table of bars."""
    return f"""
    (SELECT DISTINCT ON (ticker, fecha)
            ticker, fecha, open, high, low, close, volume, fetched_at AS ingested_at
     FROM {bars} ORDER BY fetched_at DESC, bar_id DESC)
    UNION ALL
    SELECT * FROM prices ANTI JOIN {bars} USING (ticker, fecha)
    """


def upserted_observations_sql(entries: str) -> str:
    """The stored observations after upserting the named table of entries."""
    return f"""
    ({_latest_entries_sql(entries)})
    UNION ALL
    SELECT * FROM macro_observations ANTI JOIN {entries} USING (series_id, fecha)
    """


def post_load_sql(query: str, bars: str, entries: str) -> str:
    """``query`` over the stored tables as they are after both upserts."""
    return f"""
    WITH {BAR_CTES}, {DOCUMENT_CTES},
    new_prices AS ({upserted_prices_sql(bars)}),
    new_observations AS ({upserted_observations_sql(entries)})
    SELECT * FROM (
        WITH prices AS (FROM new_prices), macro_observations AS (FROM new_observations)
        SELECT * FROM ({query}))
    """


def _latest_entries_sql(entries: str) -> str:
    return f"""
    SELECT DISTINCT ON (series_id, fecha) series_id, fecha, valor, fetched_at AS ingested_at
    FROM {entries} ORDER BY fetched_at DESC, doc_id DESC, entry_no DESC
    """


def _rule_check_sql(relation: str, check: str, column: str, violations: str) -> str:
    return f"""
    SELECT '{relation}' AS relation, '{check}' AS check_name, '{column}' AS column_name,
           count(*) AS failures, count(*) = 0 AS passed
    FROM (SELECT 1 FROM {relation} {violations})
    """


LOADED_PRICES_SQL = f"WITH {BAR_CTES} {upserted_prices_sql('accepted_bars')}"

LOADED_OBSERVATIONS_SQL = (
    f"WITH {DOCUMENT_CTES} {upserted_observations_sql('accepted_observations')}"
)

OBSERVATIONS_SINCE_SQL = f"""
WITH {DOCUMENT_CTES}
SELECT * FROM ({_latest_entries_sql("accepted_observations")}) WHERE fecha >= DATE '2023-01-01'
"""

REFRESHED_OVERVIEW_SQL = post_load_sql(
    models.MARKET_OVERVIEW_SQL, "accepted_bars", "accepted_observations"
)

_OVERVIEW_VALUES_SQL = """
(SELECT DISTINCT ON (ticker) 'price' AS metric_type, ticker AS metric_key, fecha, close AS value
 FROM prices ORDER BY fecha DESC)
UNION ALL
(SELECT DISTINCT ON (series_id) 'macro', series_id, fecha, valor
 FROM macro_observations WHERE valor IS NOT NULL ORDER BY fecha DESC)
"""

OVERVIEW_CHANGES_SQL = f"""
SELECT metric_type, metric_key,
       CASE WHEN o.fecha IS NULL THEN 'added' WHEN n.fecha IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       o.fecha AS old_fecha, o.value AS old_value, n.fecha AS new_fecha, n.value AS new_value
FROM ({_OVERVIEW_VALUES_SQL}) o
FULL JOIN ({post_load_sql(_OVERVIEW_VALUES_SQL, "accepted_bars", "accepted_observations")}) n
USING (metric_type, metric_key)
WHERE o.fecha IS DISTINCT FROM n.fecha OR o.value IS DISTINCT FROM n.value
"""

BACKFILL_REQUESTS_SQL = """
WITH bars AS (
    SELECT ticker, fecha, lead(fecha) OVER (PARTITION BY ticker ORDER BY fecha) AS next_fecha
    FROM prices WHERE fecha <= DATE '2024-04-30'
),
missing AS (
    SELECT ticker, fecha + unnest(range(1, coalesce(next_fecha, '2024-05-01') - fecha))::INT AS day
    FROM bars WHERE coalesce(next_fecha, '2024-04-30') - fecha > 4
)
SELECT ticker, min(day) AS first_missing, count(*) FILTER (isodow(day) <= 5) AS missing_weekdays,
       CASE WHEN min(day) > '2024-04-25' THEN '5d'
            WHEN min(day) > '2024-03-30' THEN '1mo' WHEN min(day) > '2024-01-30' THEN '3mo'
            WHEN min(day) > '2023-10-30' THEN '6mo' WHEN min(day) > '2023-04-30' THEN '1y'
            WHEN min(day) > '2022-04-30' THEN '2y' WHEN min(day) > '2019-04-30' THEN '5y'
            WHEN min(day) > '2014-04-30' THEN '10y' ELSE 'max' END AS period
FROM missing GROUP BY ticker
UNION
SELECT ticker, NULL, NULL, 'max' FROM asset_catalog ANTI JOIN bars USING (ticker)
WHERE ticker IS NOT NULL
"""

_MODEL_CTES = f"""
stg_prices AS ({models.STAGED_PRICES_SQL}),
stg_macro AS ({models.STAGED_MACRO_SQL}),
stg_fx_rates AS ({models.STAGED_FX_RATES_SQL}),
dim_asset AS ({models.ASSET_DIMENSION_SQL}),
dim_indicator AS ({models.INDICATOR_DIMENSION_SQL}),
fct_daily_prices AS ({models.PRICE_FACT_SQL}),
fct_macro_indicators AS ({models.MACRO_FACT_SQL}),
market_overview AS ({models.MARKET_OVERVIEW_SQL})"""

_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS relation, '{layer}' AS layer, count(*) AS row_count FROM {name}"
    for layer, names in {
        "seed": "asset_catalog indicator_catalog",
        "silver": "stg_prices stg_macro stg_fx_rates",
        "gold": "dim_asset dim_indicator fct_daily_prices fct_macro_indicators market_overview",
    }.items()
    for name in names.split()
)

_PRIMARY_KEYS = {
    "asset_catalog": "ticker",
    "indicator_catalog": "series_id",
    "dim_asset": "ticker",
    "dim_indicator": "series_id",
    "fct_daily_prices": "price_key",
    "fct_macro_indicators": "indicator_key",
}
_REQUIRED_COLUMNS = {
    "stg_prices": "ticker fecha close",
    "stg_macro": "series_id fecha",
    "stg_fx_rates": "fecha casa",
    "fct_daily_prices": "ticker fecha",
    "fct_macro_indicators": "series_id fecha",
    "market_overview": "metric_type metric_key fecha value",
}
_RULE_CHECKS_SQL = " UNION ALL ".join(
    [
        *[
            _rule_check_sql(name, "not_null", column, f"WHERE {column} IS NULL")
            for name, columns in [*_PRIMARY_KEYS.items(), *_REQUIRED_COLUMNS.items()]
            for column in columns.split()
        ],
        *[
            _rule_check_sql(
                name, "unique", key, f"GROUP BY {key} HAVING count({key}) > 1"
            )
            for name, key in _PRIMARY_KEYS.items()
        ],
        *[
            _rule_check_sql(
                name, "relationships", key, f"ANTI JOIN {parent} USING ({key})"
            )
            for name, key, parent in [
                ("fct_daily_prices", "ticker", "dim_asset"),
                ("fct_macro_indicators", "series_id", "dim_indicator"),
            ]
        ],
        _rule_check_sql(
            "stg_fx_rates",
            "accepted_values",
            "casa",
            "WHERE casa NOT IN ('oficial', 'binance') GROUP BY casa",
        ),
        _rule_check_sql(
            "market_overview",
            "unique_combination",
            "metric_type,metric_key",
            "GROUP BY metric_type, metric_key HAVING count(*) > 1",
        ),
    ]
)

PUBLISHED_ROW_COUNTS_SQL = f"WITH {_MODEL_CTES} {_ROW_COUNTS_SQL}"

RULE_FAILURES_SQL = f"WITH {_MODEL_CTES} {_RULE_CHECKS_SQL}"

# Sound inputs always give sound Gold tables, so only the five inputs can be the first to fail.
BLOCKING_STATUSES_SQL = f"""
WITH {_MODEL_CTES},
failed AS (SELECT coalesce(list(relation), []) AS names FROM ({_RULE_CHECKS_SQL}) WHERE NOT passed),
inputs(relation, upstream) AS (
    VALUES ('dim_asset', ['stg_prices', 'asset_catalog']),
           ('dim_indicator', ['stg_macro', 'indicator_catalog']),
           ('fct_daily_prices', ['stg_prices']),
           ('fct_macro_indicators', ['stg_macro']),
           ('market_overview',
            ['stg_prices', 'stg_macro', 'stg_fx_rates', 'asset_catalog', 'indicator_catalog'])
)
SELECT relation,
       CASE WHEN list_has_any(upstream, (SELECT names FROM failed)) THEN 'skipped'
            WHEN list_contains((SELECT names FROM failed), relation) THEN 'failed'
            ELSE 'passed' END AS status,
       if(list_has_any(upstream, (SELECT names FROM failed)), NULL, row_count) AS row_count
FROM ({_ROW_COUNTS_SQL}) LEFT JOIN inputs USING (relation)
"""

_PROFILES = " UNION ALL ".join(f"""
    SELECT '{name}' AS relation, column_name, figures.*
    FROM (UNPIVOT (SELECT {{'row_count': count(*), 'null_count': count(*) - count(COLUMNS(*)),
                           'distinct_count': count(DISTINCT COLUMNS(*))}} FROM {name})
          ON * INTO NAME column_name VALUE figures)
    """ for name in dict.fromkeys([*_PRIMARY_KEYS, *_REQUIRED_COLUMNS]))
COLUMN_PROFILES_SQL = f"WITH {_MODEL_CTES} {_PROFILES}"

_NUMBERS = ", ".join(
    f"if(json_type(bar, '{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), "
    f"try_cast(bar ->> '{name}' AS DOUBLE), NULL) AS {name}"
    for name in ("open", "high", "low", "close", "volume")
)

# The answers become feeds. A key without a list becomes an invalid record, which fails its run.
FETCHED_TABLES_SQL = f"""
WITH answers AS (
    SELECT run_id, feed, started_at AS fetched_at, key,
           run_id::HUGEINT * 1000000 + row_number() OVER (PARTITION BY run_id ORDER BY key) AS id,
           arg_min(body, attempt)
               FILTER (attempt <= 3 AND http_status < 400 AND json_valid(body)) AS body
    FROM (SELECT DISTINCT run_id, feed, started_at, unnest(keys) AS key FROM fetch_runs)
    LEFT JOIN provider_responses USING (run_id, key)
    WHERE key IS NOT NULL GROUP BY run_id, feed, started_at, key
),
macro_feed AS (
    SELECT id AS doc_id, run_id, fetched_at, key AS series_id, body AS payload
    FROM answers WHERE feed = 'macro'
),
price_feed AS (
    SELECT id * 1000000 + place AS bar_id, run_id, fetched_at, key AS ticker, bar ->> 'ts' AS ts,
           {_NUMBERS}
    FROM (SELECT *, unnest(json_extract(body, '$.bars[*]')) AS bar,
                 generate_subscripts(json_extract(body, '$.bars[*]'), 1) AS place
          FROM answers WHERE feed = 'price')
    UNION ALL
    SELECT id * 1000000, run_id, fetched_at, NULL, NULL, 0, 0, 0, 0, 0 FROM answers
    WHERE feed = 'price' AND json_type(body, '$.bars') IS DISTINCT FROM 'ARRAY'
),
{BAR_CTES}, {DOCUMENT_CTES}
SELECT 'price' AS feed, ticker AS key, fecha, open, high, low, close, volume,
       NULL::DOUBLE AS valor, ingested_at
FROM ({upserted_prices_sql("accepted_bars")})
UNION ALL BY NAME
SELECT 'macro' AS feed, series_id AS key, fecha, valor, ingested_at
FROM ({upserted_observations_sql("accepted_observations")})
"""
