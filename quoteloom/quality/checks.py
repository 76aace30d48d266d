"""The five data quality rule types. A rule returns its violations and passes if there are none."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from quoteloom.operators.stack import union_by_name

ERROR = "error"
WARN = "warn"

Relations = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Rule(ABC):
    """A rule on a named relation. An ``error`` blocks a build; a ``warn`` is only reported."""

    check_name: ClassVar[str]

    relation: str
    severity: str = field(default=ERROR, kw_only=True)

    @property
    @abstractmethod
    def column_name(self) -> str:
        """The checked column names, formatted for reports."""

    @property
    def needs(self) -> set[str]:
        """The names of the relations required to evaluate the rule."""
        return {self.relation}

    @abstractmethod
    def violations(self, relations: Relations) -> DataFrame:
        """Return one row per violation."""

    def failures(self, relations: Relations) -> DataFrame:
        """Return a single row with the violation count in ``failures``."""
        return self.violations(relations).agg(count("*").alias("failures"))


@dataclass(frozen=True)
class ColumnRule(Rule):
    """A rule on a single column."""

    column: str

    @property
    def column_name(self) -> str:
        return self.column

    def _filled_rows(self, relations: Relations) -> DataFrame:
        return relations[self.relation].where(col(self.column).isNotNull())


@dataclass(frozen=True)
class NotNull(ColumnRule):
    """Reports each row where the column is null. NaN and empty strings pass."""

    check_name = "not_null"

    def violations(self, relations: Relations) -> DataFrame:
        return relations[self.relation].where(col(self.column).isNull())


@dataclass(frozen=True)
class Unique(ColumnRule):
    """Reports each duplicated value once, with its count in ``n_records``. Nulls are ignored."""

    check_name = "unique"

    def violations(self, relations: Relations) -> DataFrame:
        return _count_by_columns(self._filled_rows(relations), self.column).where(
            "n_records > 1"
        )


@dataclass(frozen=True)
class AcceptedValues(ColumnRule):
    """Reports each distinct value not in ``values``, with its ``n_records``. Nulls are ignored."""

    check_name = "accepted_values"

    values: tuple[str, ...]

    def violations(self, relations: Relations) -> DataFrame:
        invalid_rows = relations[self.relation].where(
            ~col(self.column).isin(*self.values)
        )
        return _count_by_columns(invalid_rows, self.column)


@dataclass(frozen=True)
class Relationship(ColumnRule):
    """Reports each row whose key is not in the same column of ``parent``. Nulls are ignored."""

    check_name = "relationships"

    parent: str

    @property
    def needs(self) -> set[str]:
        return {self.relation, self.parent}

    def violations(self, relations: Relations) -> DataFrame:
        return self._orphans(self._filled_rows(relations), relations)

    def failures(self, relations: Relations) -> DataFrame:
        # Pre-aggregate so the join processes one row per key instead of the whole fact table.
        orphans = self._orphans(
            _count_by_columns(self._filled_rows(relations), self.column), relations
        )
        return orphans.agg(coalesce(F.sum("n_records"), lit(0)).alias("failures"))

    def _orphans(self, df: DataFrame, relations: Relations) -> DataFrame:
        parent_keys = relations[self.parent].select(self.column).distinct()
        return df.join(parent_keys, self.column, "left_anti")


@dataclass(frozen=True)
class UniqueCombination(Rule):
    """Reports each duplicated combination once, with its ``n_records``. Nulls compare as equal."""

    check_name = "unique_combination"

    columns: tuple[str, ...]

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)

    def violations(self, relations: Relations) -> DataFrame:
        return _count_by_columns(relations[self.relation], *self.columns).where(
            "n_records > 1"
        )


def evaluate(rules: Sequence[Rule], relations: Relations) -> DataFrame:
    """Return one row per rule with ``failures`` and ``passed``, as a single query plan."""
    not_null_rules = [rule for rule in rules if isinstance(rule, NotNull)]
    failure_counts = [
        rule.failures(relations).select(*rule_columns(rule), "failures")
        for rule in rules
        if not isinstance(rule, NotNull)
    ]
    if not_null_rules:
        failure_counts.append(count_nulls(not_null_rules, relations).drop("row_count"))
    return union_by_name(failure_counts).withColumn("passed", col("failures") == 0)


def count_nulls(rules: Sequence[NotNull], relations: Relations) -> DataFrame:
    """Return ``row_count`` and ``failures`` for each not-null rule, scanning each relation once."""
    aggs_by_relation = defaultdict(list)
    for rule in rules:
        null_count = count_if(col(rule.column).isNull())
        aggs_by_relation[rule.relation].append(
            struct(
                *rule_columns(rule),
                count("*").alias("row_count"),
                null_count.alias("failures"),
            )
        )
    return union_by_name(
        relations[name]
        .agg(array(*rule_aggs).alias("outcomes"))
        .select(inline("outcomes"))
        for name, rule_aggs in aggs_by_relation.items()
    )


def find_violating_values(
    rules: Sequence[ColumnRule],
    relations: Relations,
    value_alias: str,
    *detail_columns: str
) -> DataFrame:
    """Union the violations of ``rules``, casting each checked value to a string."""
    return union_by_name(
        rule.violations(relations).select(
            lit(rule.relation).alias("relation"),
            lit(rule.column).alias("column_name"),
            col(rule.column).cast("string").alias(value_alias),
            *detail_columns,
        )
        for rule in rules
    )


def rule_columns(rule: Rule) -> list[Column]:
    """Return the literal columns that identify a rule in a report."""
    names = ("relation", "check_name", "column_name", "severity")
    return [lit(getattr(rule, name)).alias(name) for name in names]


def _count_by_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("n_records"))
