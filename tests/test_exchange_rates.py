from decimal import Decimal
from unittest.mock import Mock

from quoteloom.sources.exchange_rates import (
    read_exchange_rates,
    read_exchange_rates_over_jdbc,
)
from tests.builders import day, frame
from tests.comparison import collect_rows

DECLARED_RATES = [(day(1), "oficial", 6.86, 6.96, None, False)]


def create_source_rates_df(spark):
    schema = (
        "id int, casa string, fecha date, compra decimal(9,2), venta decimal(9,2), "
        "brecha_pct decimal(9,2), imputado boolean"
    )
    row = (1, "oficial", day(1), Decimal("6.86"), Decimal("6.96"), None, False)
    return frame(spark, schema, [row])


def test_catalog_table_is_read_with_declared_schema(spark):
    create_source_rates_df(spark).createOrReplaceTempView("their_rates")
    assert (
        collect_rows(read_exchange_rates(spark, "table:their_rates")) == DECLARED_RATES
    )


def test_jdbc_read_is_partitioned_by_date(spark):
    mock_spark = Mock()
    mock_reader = mock_spark.read.format.return_value
    mock_reader.options.return_value = mock_reader
    mock_reader.load.return_value = create_source_rates_df(spark)

    # The JDBC URL is a placeholder; no database is contacted.
    rates_df = read_exchange_rates_over_jdbc(
        mock_spark, "jdbc:none", "rates", (day(1), day(31)), 4
    )
    options = mock_reader.options.call_args_list[0].kwargs
    assert collect_rows(rates_df) == DECLARED_RATES
    assert (options["partitionColumn"], options["numPartitions"]) == ("fecha", 4)
    assert (options["lowerBound"], options["upperBound"]) == (
        "2024-01-01",
        "2024-01-31",
    )
