"""Monthly files read as one table although their columns drifted between months.

Producers change the case and order of column names, leave columns out and write
numbers as text. The table's own column names and types decide: each month's
columns are matched by name, converted where their type differs, and filled with
NULL where they are missing. Nothing is guessed, and no value is lost on the way:
one that does not fit stops the load with the month and the column.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _converted(value: Column, kind: T.DataType, month: str, name: str) -> Column:
    """``value`` as ``kind``; a value that changes or gets lost in the conversion raises an error."""
    fitting = value.try_cast(kind)
    told = F.concat(F.lit(f"month {month}, column {name}: "), value.cast("string"), F.lit(f" is no {kind.simpleString()}"))
    kept = fitting.isNotNull()
    if isinstance(kind, T.IntegralType):
        kept = kept & (value.try_cast("decimal(38,9)") == fitting)  # 2.5 is no whole number
    return F.when(value.isNull() | kept, fitting).otherwise(F.raise_error(told).cast(kind))


def conform_month(df: DataFrame, schema: T.StructType, month: str) -> DataFrame:
    """The columns of ``schema``, found in ``df`` by name whatever their case, order and type."""
    present = {field.name.lower(): field for field in df.schema.fields}
    unknown = present.keys() - {field.name.lower() for field in schema.fields}
    if unknown:
        raise ValueError(f"month {month} has columns that the table lacks: {', '.join(sorted(unknown))}")
    columns = []
    for field in schema.fields:
        found = present.get(field.name.lower())
        if found is None:
            column = F.lit(None).cast(field.dataType)
        elif found.dataType == field.dataType:
            column = F.col(f"`{found.name}`")
        else:
            column = _converted(F.col(f"`{found.name}`"), field.dataType, month, field.name)
        columns.append(column.alias(field.name))
    return df.select(*columns)


def read_months(spark: SparkSession, months: Mapping[str, str], schema: T.StructType) -> DataFrame:
    """All rows of the Parquet data sets in ``months`` (their paths by month) as one table of ``schema``."""
    parts = [conform_month(spark.read.parquet(path), schema, month) for month, path in months.items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
