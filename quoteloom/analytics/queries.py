"""Analytics queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom import defaults
from quoteloom.analytics import bars, currency, macro, market, risk
from quoteloom.models.queries import stg_fx_rates, stg_macro, stg_prices
from quoteloom.schemas import PRICE_KEY
from quoteloom.sources.folder import read_table


def resample_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily prices to weekly and monthly bars."""
    return bars.resample_bars(stg_prices(spark, data_dir))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, rolling volatility and the 52-week range per asset and day."""
    return bars.compute_rolling_stats(stg_prices(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's maximum drawdown and recovery date."""
    return risk.compute_max_drawdowns(stg_prices(spark, data_dir))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's exponentially weighted daily volatility."""
    return risk.compute_ewma_volatility(stg_prices(spark, data_dir))


def fit_market_beta(
    spark: SparkSession, data_dir: str, benchmark: str = defaults.BENCHMARK_TICKER
) -> DataFrame:
    """Estimate each asset's beta against the benchmark index."""
    return risk.compute_market_betas(stg_prices(spark, data_dir), benchmark)


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five gainers and losers."""
    return market.get_top_movers(stg_prices(spark, data_dir))


def market_breadth_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advancer and decliner counts and the median return per asset type and day."""
    return market.breadth(
        stg_prices(spark, data_dir), read_table(spark, data_dir, "asset_catalog")
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily returns per asset type and month."""
    catalog = read_table(spark, data_dir, "asset_catalog")
    return market.compute_return_quantiles(stg_prices(spark, data_dir), catalog)


def prices_in_local_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert closing prices to bolivianos at the official and parallel rates."""
    return currency.convert_closes_to_bolivianos(
        stg_prices(spark, data_dir), stg_fx_rates(spark, data_dir)
    )


def fx_premium_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each venue's daily premium over the official rate."""
    return currency.compute_venue_premiums(stg_fx_rates(spark, data_dir))


def prices_with_macro_asof(
    spark: SparkSession, data_dir: str, series_id: str = defaults.POLICY_RATE_SERIES
) -> DataFrame:
    """Join each closing price to an indicator's value as of that date."""
    prices = stg_prices(spark, data_dir)
    observations = stg_macro(spark, data_dir)
    return macro.join_closes_with_indicator(prices, observations, series_id)


def macro_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all macro series to a common monthly frequency."""
    return macro.build_monthly_panel(stg_macro(spark, data_dir))


def macro_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change for each macro observation."""
    return macro.compute_year_over_year(stg_macro(spark, data_dir))
