"""Client queries pinned to a single published build."""

from datetime import date

from pyspark.sql import DataFrame

from quoteloom.models.staging import stage_macro, stage_prices
from quoteloom.serving import exports, history, snapshot
from quoteloom.storage import files
from quoteloom.warehouse import Warehouse

# Fact tables contain every staged row, so a build does not need to materialize these two views.
STAGING_VIEWS = {
    "stg_prices": ("fct_daily_prices", stage_prices),
    "stg_macro": ("fct_macro_indicators", stage_macro),
}
PAGE_SIZE = 1000


class NotPublishedError(LookupError):
    """Raised when the requested table has not been published."""


class PublishedMarket:
    """Reader pinned to the build that was current at construction, unaffected by later builds."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._folders = warehouse.gold.current().parts

    def table(self, name: str) -> DataFrame:
        """Read a catalog, staging view, dimension, fact table or ``market_overview`` by name."""
        if name in STAGING_VIEWS:
            fact_table, stage_fn = STAGING_VIEWS[name]
            return stage_fn(self.table(fact_table))
        if name not in self._folders:
            raise NotPublishedError(
                f"{name} has not been published in {self._warehouse.root}."
            )
        return self._warehouse.spark.read.parquet(self._folders[name])

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables and views in the build, keyed by name."""
        views = [
            name
            for name, (fact_table, _) in STAGING_VIEWS.items()
            if fact_table in self._folders
        ]
        return {name: self.table(name) for name in [*self._folders, *views]}

    def latest_prices(self) -> DataFrame:
        """Return the latest close for each asset."""
        return snapshot.latest_prices(self._overview())

    def latest_indicators(self) -> DataFrame:
        """Return the latest published value for each indicator."""
        return snapshot.latest_indicators(self._overview())

    def latest_fx(self) -> DataFrame:
        """Return the latest official and parallel rates and their gap as one row."""
        return snapshot.latest_fx(self._overview())

    def overview_document(self) -> DataFrame:
        """Return the latest prices, indicators and FX rates as one nested row."""
        return snapshot.overview_document(self._overview())

    def price_history(
        self, ticker: str, desde: date | None = None, hasta: date | None = None
    ) -> DataFrame:
        """Return a ticker's bars within optional bounds. Raise `UnknownKeyError` if unknown."""
        return history.price_history(
            self.table("fct_daily_prices"), ticker, desde, hasta
        )

    def macro_history(self, series_id: str) -> DataFrame:
        """Return a series' observations. Raise `UnknownKeyError` if it has none."""
        return history.macro_history(self.table("fct_macro_indicators"), series_id)

    def create_views(self) -> list[str]:
        """Register each table in the build as a temp view for ``spark.sql``; return their names."""
        tables = self.tables()
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return list(tables)

    def export(self, folder: str, page_size: int | None = PAGE_SIZE) -> None:
        """Write all histories and the overview as JSON, paginating the overview if given a size."""
        facts = map(self.table, ("fct_daily_prices", "fct_macro_indicators"))
        exports.export_responses(
            exports.build_history_responses(*facts), files.join(folder, "histories")
        )
        if page_size:
            pages = exports.overview_pages(self._overview(), page_size)
            exports.export_responses(pages, files.join(folder, "overview_pages"))
        else:
            exports.export_overview(self._overview(), files.join(folder, "overview"))

    def _overview(self) -> DataFrame:
        return self.table("market_overview")
