"""Schema validation and profiling for the source columns used by the reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.operators.tally import union_by_name
from reachtally.sources.tables import ACTIONS, ACTIVITIES, SEQUENCES, SourceTable


def profile_columns(table: SourceTable, df: DataFrame) -> DataFrame:
    """Return one row per report column of `table`, with exact counts from a single scan of `df`.

    Empty and space-padded strings are counted because the reports use exact string matching.
    """

    def profile_column(column_name: str) -> Column:
        value = F.col(column_name)
        string_value = (
            value
            if table.columns[column_name] == "string"
            else F.lit(None).cast("string")
        )
        return F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(column_name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(string_value == "").alias("empty_count"),
            F.count_if(string_value.startswith(" ") | string_value.endswith(" ")).alias(
                "padded_count"
            ),
            F.count_distinct(value).alias("distinct_count"),
        )

    profiles = F.array(*map(profile_column, table.report_columns)).alias("profiles")
    return df.agg(profiles).select(F.inline("profiles"))


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas of the three source tables and profile their report columns.

    Raises:
        SchemaError: if a column is missing or has the wrong type. Names the table and column.
    """
    tables = (ACTIVITIES, ACTIONS, SEQUENCES)
    return union_by_name(
        *(profile_columns(table, table.read(spark, data_dir)) for table in tables)
    )
