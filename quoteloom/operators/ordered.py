"""Window calculations over keys that may be too long for one task.

A plain window sorts all rows of a key in a single task. That is fine for a stored history, which
has one row a day, but a feed or a request log can put a third of its rows under one key. `line_up`
cuts such keys into consecutive slices. Each calculation runs within the slices, and a small table
of per-slice summaries carries it across their borders, so the result is exactly that of the plain
window. Where no key is long, it *is* the plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from quoteloom.functions.arrays import count_at_or_below
from quoteloom.session import shuffle_width
from quoteloom.storage.scratch import materialize

MIN_SLICE_ROWS = 20_000
_SAMPLES_PER_SLICE = 32
_BOUNDARIES_PER_PAGE = 255


@dataclass(frozen=True)
class Scan:
    """A calculation along ordered rows that can be resumed from summaries of other slices.

    ``within`` computes it inside a slice, ``summary`` aggregates a slice given its order, ``carry``
    turns the summaries into what a slice inherits, and ``combine`` adds that to the local result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag_scan(value: Column) -> Scan:
    """The value in the row before. Wrap a nullable value in a struct."""
    return Scan(
        within=lambda rows: lag(value).over(rows),
        summary=lambda order: max_by(value, order),
        carry=lambda last, slices: lag(last).over(slices),
        combine=coalesce,
    )


def lead_scan(value: Column) -> Scan:
    """The value in the row after. Wrap a nullable value in a struct."""
    return Scan(
        within=lambda rows: lead(value).over(rows),
        summary=lambda order: min_by(value, order),
        carry=lambda first, slices: lead(first).over(slices),
        combine=coalesce,
    )


def running_max_scan(value: Column) -> Scan:
    """The greatest non-null value up to and including the row."""
    return Scan(
        within=lambda rows: F.max(value).over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda order: F.max(value),
        carry=lambda greatest, slices: F.max(greatest).over(_preceding_frame(slices)),
        combine=F.greatest,
    )


def position() -> Scan:
    """The row's number within its key, from 1, as a bigint."""
    return Scan(
        within=lambda rows: count("*").over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda order: count("*"),
        carry=lambda size, slices: F.sum(size).over(_preceding_frame(slices)),
        combine=lambda local, before: local + coalesce(before, lit(0)),
    )


def count_scan() -> Scan:
    """The number of rows of the row's key."""
    return Scan(
        within=lambda rows: count("*").over(_unbounded_frame(rows)),
        summary=lambda order: count("*"),
        carry=lambda size, slices: F.sum(size).over(_unbounded_frame(slices)),
        combine=lambda local, total: coalesce(total, local),
    )


@dataclass(frozen=True)
class Lines:
    """Rows in order within their keys, as made by `line_up`.

    If ``sliced``, ``_long`` marks the rows of long keys and ``_slice`` numbers their slices.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool = False

    def scan(self, **scans: Scan) -> "Lines":
        """Add one column for each named calculation."""
        # With ``_long`` in the partitioning, a filter on it can pass below this window.
        group = [*self.keys, "_long", "_slice"] if self.sliced else self.keys
        in_order = Window.partitionBy(*group).orderBy(*self.order)
        rows = self.frame.withColumns(
            {name: scan.within(in_order) for name, scan in scans.items()}
        )
        if self.sliced:
            # At most two summaries per cut, and `line_up` makes a few cuts per shuffle partition.
            joined = rows.join(broadcast(self._carried(scans)), group, "left")
            rows = joined.withColumns(
                {
                    name: scan.combine(col(name), col("_carried")[name])
                    for name, scan in scans.items()
                }
            ).drop("_carried")
        return replace(self, frame=rows)

    def where(self, condition: Column) -> "Lines":
        """Keep the matching rows; later calculations see only those."""
        return replace(self, frame=self.frame.where(condition))

    def rows(self) -> DataFrame:
        """The rows with the calculated columns."""
        return self.frame.drop("_long", "_slice")

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        order = struct(*self.order)
        summaries = (
            self.frame.where("_long")
            .groupBy(*self.keys, "_long", "_slice")
            .agg(*[scan.summary(order).alias(name) for name, scan in scans.items()])
        )
        slices = Window.partitionBy(*self.keys).orderBy("_slice")
        carried = [
            scan.carry(col(name), slices).alias(name) for name, scan in scans.items()
        ]
        return summaries.select(
            *self.keys, "_long", "_slice", struct(*carried).alias("_carried")
        )


def prepare_ordered_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Lines:
    """Prepare ``rows`` for calculations in ascending ``order`` within ``keys``.

    None of these columns may be null, and ``order`` should be unique within a key, because tied
    rows share a slice. The rows are computed once, here. A sample of them picks the places to cut;
    it decides how even the slices are, never the result.
    """
    rows = materialize(rows, "lines")
    total = rows.count()
    slice_rows = max(MIN_SLICE_ROWS, total // (4 * shuffle_width(rows.sparkSession)))
    if total <= slice_rows:
        return Lines(rows, keys, order)

    pages = materialize(_build_boundary_pages(rows, keys, order, slice_rows), "cuts")
    most_pages = pages.agg(F.max("_page")).first()[0]
    if most_pages is None:
        return Lines(rows, keys, order)
    return Lines(
        _with_slices(rows, pages, keys, order, most_pages), keys, order, sliced=True
    )


def _build_boundary_pages(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], slice_rows: int
) -> DataFrame:
    """The sorted ``_cuts`` of each long key, in pages numbered from 1."""
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    sample = rows.select(*keys, *order).sample(samples_per_slice / slice_rows, seed=0)
    page = ceil(col("_rank") / (samples_per_slice * _BOUNDARIES_PER_PAGE))
    return (
        sample.withColumn(
            "_rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .where(col("_rank") % samples_per_slice == 0)
        .groupBy(*keys, page.alias("_page"))
        .agg(sort_array(collect_list(struct(*order))).alias("_cuts"))
    )


def _with_slices(
    rows: DataFrame,
    pages: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    most_pages: int,
) -> DataFrame:
    """Find each row's page and then its place in it, so that no row carries a long list of cuts.

    There are about four cuts per shuffle partition at any data size, which bounds both broadcasts.
    """
    first_cuts = sort_array(collect_list(get("_cuts", 0)))
    starts = pages.groupBy(*keys).agg(first_cuts.alias("_cuts"))

    def cuts_passed(longest: int) -> Column:
        passed = count_at_or_below(col("_cuts"), col("_place"), longest)
        return when(col("_cuts").isNotNull(), passed).otherwise(0)

    number = col("_page") * _BOUNDARIES_PER_PAGE + cuts_passed(_BOUNDARIES_PER_PAGE)
    return (
        rows.withColumn("_place", struct(*order))
        .join(broadcast(starts), list(keys), "left")
        .withColumns(
            {"_long": col("_cuts").isNotNull(), "_page": cuts_passed(most_pages)}
        )
        .drop("_cuts")
        .join(broadcast(pages), [*keys, "_page"], "left")
        .select(*rows.columns, "_long", number.alias("_slice"))
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
