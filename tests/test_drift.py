"""Months with drifted columns: matched by name, converted without loss, or refused by name."""

import pytest

from metroflow.sources.drift import conform_month, read_months


def test_names_types_and_missing_columns(spark, scratch_dir):
    table = spark.createDataFrame([], "id long, fare double, flag string").schema
    months = {"2019-01": ("FLAG string, ID string", [("", "7"), (None, None)]), "2019-02": ("id long, fare double, flag string", [(8, 2.5, "Y")])}
    for month, (schema, rows) in months.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{month}")
    paths = {month: f"{scratch_dir}/{month}" for month in months}
    expected = [(7, None, ""), (8, 2.5, "Y"), (None, None, None)]
    for order in (paths, dict(reversed(paths.items()))):
        assert sorted(map(tuple, read_months(spark, order, table).collect()), key=str) == expected
    assert read_months(spark, {}, table).count() == 0


@pytest.mark.parametrize("value", ["x7", "2.5", "", "99999999999999999999"])
def test_a_value_that_does_not_fit_stops_the_load(spark, value):
    table = spark.createDataFrame([], "id long").schema
    bad = spark.createDataFrame([("1",), (value,)], "ID string")
    with pytest.raises(Exception, match="month 2019-03, column id"):
        conform_month(bad, table, "2019-03").collect()


def test_an_unknown_column_stops_the_load(spark):
    with pytest.raises(ValueError, match="month 2019-03 .* extra"):
        conform_month(spark.range(1).withColumnRenamed("id", "extra"), spark.createDataFrame([], "id long").schema, "2019-03")
