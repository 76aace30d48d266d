"""Rebuild the star schema with data quality checks.

A build runs in three fixed stages. Each stage writes its tables concurrently to a draft version,
then evaluates their quality rules against the written data. The draft is not visible to readers
until it is published.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Row

from quoteloom.models.dimensions import asset_dimension, indicator_dimension
from quoteloom.models.facts import macro_fact, price_fact
from quoteloom.models.overview import overview_mart
from quoteloom.models.staging import stage_fx_rates, stage_macro, stage_prices
from quoteloom.quality.checks import ERROR, Relations, Rule, evaluate
from quoteloom.quality.rules import BUILD_RULES
from quoteloom.schemas import MACRO_KEY, PRICE_KEY
from quoteloom.session import run_concurrently
from quoteloom.storage import files
from quoteloom.storage.scratch import materialize
from quoteloom.warehouse import Warehouse

log = logging.getLogger(__name__)

SOURCES = (
    "prices",
    "macro_observations",
    "exchange_rates",
    "asset_catalog",
    "indicator_catalog",
)
SEED, SILVER, GOLD = "seed", "silver", "gold"
PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"
REPORT_FILE = "quality_report.json"

_SUMMARY_MODELS = ("dim_asset", "dim_indicator", "market_overview")


@dataclass(frozen=True)
class Model:
    """A relation derived from those in ``reads``, stored as a table unless ``is_view`` is set."""

    name: str
    layer: str
    define: Callable[..., DataFrame]
    reads: tuple[str, ...]
    lookup_order: tuple[str, ...] = ()
    is_view: bool = False

    def over(self, relations: Relations) -> DataFrame:
        """Build the model's DataFrame from its upstream relations."""
        return self.define(*[relations[name] for name in self.reads])


STAGES = (
    (
        Model("asset_catalog", SEED, lambda df: df, ("asset_catalog",)),
        Model("indicator_catalog", SEED, lambda df: df, ("indicator_catalog",)),
        Model("stg_prices", SILVER, stage_prices, ("prices",), is_view=True),
        Model("stg_macro", SILVER, stage_macro, ("macro_observations",), is_view=True),
        # The source rates can change while being read, so each build stores a snapshot.
        Model("stg_fx_rates", SILVER, stage_fx_rates, ("exchange_rates",)),
    ),
    (
        Model("dim_asset", GOLD, asset_dimension, ("stg_prices", "asset_catalog")),
        Model(
            "dim_indicator",
            GOLD,
            indicator_dimension,
            ("stg_macro", "indicator_catalog"),
        ),
        Model("fct_daily_prices", GOLD, price_fact, ("stg_prices",), PRICE_KEY),
        Model("fct_macro_indicators", GOLD, macro_fact, ("stg_macro",), MACRO_KEY),
    ),
    (
        Model(
            "market_overview",
            GOLD,
            overview_mart,
            (
                "fct_daily_prices",
                "dim_asset",
                "fct_macro_indicators",
                "dim_indicator",
                "stg_fx_rates",
            ),
        ),
    ),
)
MODELS = tuple(model for stage in STAGES for model in stage)


@dataclass
class Build:
    """The result of a build: its relations, their statuses, and one row per evaluated rule."""

    folder: str
    relations: dict[str, DataFrame] = field(default_factory=dict)
    statuses: dict[str, str] = field(default_factory=dict)
    report: list[Row] = field(default_factory=list)

    def with_status(self, *statuses: str) -> set[str]:
        """Return the names of the relations with any of the given statuses."""
        return {name for name, status in self.statuses.items() if status in statuses}


class BuildFailedError(RuntimeError):
    """Raised when a blocking quality rule fails."""

    def __init__(self, build: Build):
        failed = ", ".join(sorted(build.with_status(FAILED)))
        super().__init__(
            f"Rules failed on {failed}; see {files.join(build.folder, REPORT_FILE)}"
        )
        self.build = build


def rebuild(
    warehouse: Warehouse,
    sources: Relations,
    rules: Sequence[Rule] = BUILD_RULES,
    publish_what_passes: bool = False,
) -> Build:
    """Rebuild every relation from the five `SOURCES`, validate it, and publish the result.

    A relation that violates an ``error`` rule fails, and its downstream models are skipped. By
    default this raises `BuildFailedError` and publishes nothing. With ``publish_what_passes``, the
    passing models are published and the others keep their previous version. The staging relations
    are registered as temporary views in the session.
    """
    draft = warehouse.gold.draft()
    build = Build(draft.path)
    for stage in STAGES:
        _build_stage(warehouse, build, stage, sources)
        _check_stage(warehouse, build, stage, rules)
    _save_report(warehouse, build)
    if build.with_status(FAILED) and not publish_what_passes:
        raise BuildFailedError(build)

    passed_models = [model for model in MODELS if build.statuses[model.name] == PASSED]
    tables = [model.name for model in passed_models if not model.is_view]
    warehouse.gold.publish(draft, tables, kept=draft.base.parts)
    for model in passed_models:
        if model.layer == SILVER:
            build.relations[model.name].createOrReplaceTempView(model.name)
    return build


def define_relations(sources: Relations) -> dict[str, DataFrame]:
    """Return all relations of a build without publishing or validating them.

    The dimensions and the overview are small but each requires a full history scan, so they are
    materialized once. The other relations are projections and stay lazy.
    """
    relations = dict(sources)

    def build_model(model: Model) -> DataFrame:
        df = model.over(relations)
        return materialize(df, model.name) if model.name in _SUMMARY_MODELS else df

    for stage in STAGES:
        dfs = run_concurrently(
            sources["prices"].sparkSession, *[partial(build_model, m) for m in stage]
        )
        relations.update(zip((model.name for model in stage), dfs, strict=True))
    return {model.name: relations[model.name] for model in MODELS}


def _build_stage(
    warehouse: Warehouse, build: Build, stage: Sequence[Model], sources: Relations
) -> None:
    def build_model(model: Model) -> DataFrame:
        df = model.over({**sources, **build.relations})
        if model.is_view:
            return df
        if model.lookup_order:
            df = df.sortWithinPartitions(*model.lookup_order)
        return files.write_new_table(df, files.join(build.folder, model.name))

    failed_or_skipped = build.with_status(FAILED, SKIPPED)
    runnable = [model for model in stage if failed_or_skipped.isdisjoint(model.reads)]
    dfs = run_concurrently(
        warehouse.spark, *[partial(build_model, model) for model in runnable]
    )
    build.relations.update(
        {model.name: df for model, df in zip(runnable, dfs, strict=True)}
    )


def _check_stage(
    warehouse: Warehouse, build: Build, stage: Sequence[Model], rules: Sequence[Rule]
) -> None:
    def run_checks(name: str) -> list[Row]:
        model_rules = [
            rule for rule in rules if rule.relation == name and rule.needs <= built
        ]
        return evaluate(model_rules, build.relations).collect() if model_rules else []

    built = set(build.relations)
    results = run_concurrently(
        warehouse.spark, *[partial(run_checks, m.name) for m in stage]
    )
    for model, model_results in zip(stage, results, strict=True):
        build.report.extend(model_results)
        if model.name not in built:
            build.statuses[model.name] = SKIPPED
        elif any(row.severity == ERROR and not row.passed for row in model_results):
            build.statuses[model.name] = FAILED
        else:
            build.statuses[model.name] = PASSED


def _save_report(warehouse: Warehouse, build: Build) -> None:
    results = [row.asDict() for row in build.report]
    for result in results:
        if not result["passed"]:
            level = logging.ERROR if result["severity"] == ERROR else logging.WARNING
            log.log(
                level,
                "%(check_name)s on %(relation)s.%(column_name)s: %(failures)d",
                result,
            )
    report = json.dumps({"relations": build.statuses, "rules": results}, indent=2)
    files.write_text_atomically(
        warehouse.spark, files.join(build.folder, REPORT_FILE), report
    )
