"""Combine separately computed counts using unions instead of joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union DataFrames and sum every non-key column by `keys`, treating missing counts as 0."""
    combined = union_by_name(*dfs)
    count_cols = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *(total(name).alias(name) for name in count_cols)
    )


def total(count_col: Column | str) -> Column:
    """Sum a count column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(count_col), F.lit(0))


def explode_literals(values: Iterable) -> Column:
    """Explode a small collection of literals into one row per value."""
    return F.explode(F.array(*map(F.lit, values)))


def build_key_spine(spark: SparkSession, **dimensions: Iterable) -> DataFrame:
    """Build the Cartesian product of the given values, so keys without data are still reported."""
    spine = spark.range(1, numPartitions=1)
    for name, values in dimensions.items():
        spine = spine.withColumn(name, explode_literals(values))
    return spine.select(*dimensions)
