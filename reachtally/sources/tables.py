"""Declared schemas for the four source tables, and readers that enforce them."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from reachtally.functions.dates import to_calendar_date, week_ending
from reachtally.functions.raw_times import parse_timestamp
from reachtally.sources.files import exists, is_directory, glob_names
from reachtally.sources.stored_table import StoredTable

DEFAULT_BATCH_BYTES = 256 * 2**30


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


@dataclass(frozen=True)
class SourceTable:
    """A source table definition.

    Attributes:
        columns: mapping of column name to data type.
        report_columns: the columns that the reports read.
        split_by: optional date partition columns that Spark can use for partition pruning.
    """

    name: str
    columns: dict[str, str]
    report_columns: tuple[str, ...] = ()
    split_by: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The declared schema as DDL."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def only(self, *columns: str) -> "SourceTable":
        """Return a copy of this definition restricted to `columns`."""
        return replace(
            self, columns={column: self.columns[column] for column in columns}
        )

    def for_reports(self, *extra_columns: str) -> "SourceTable":
        """Return a copy of this definition restricted to the report columns and `extra_columns`."""
        return self.only(*self.report_columns, *extra_columns)

    def check(self, df: DataFrame) -> DataFrame:
        """Validate the schema of `df` and select the declared columns, matched case-insensitively.

        Raises:
            SchemaError: naming the table and every column that is missing or has the wrong type.
        """
        actual = {column.lower(): (column, dtype) for column, dtype in df.dtypes}
        expected = self.columns | {
            column: "date" for column in self.split_by if column in actual
        }
        errors = []
        for column, dtype in expected.items():
            if column not in actual:
                errors.append(f"{self.name}.{column} is missing")
            elif actual[column][1] != dtype:
                errors.append(
                    f"{self.name}.{column} is {actual[column][1]}, expected {dtype}"
                )
        if errors:
            raise SchemaError("; ".join(errors))
        renames = {
            actual[column][0]: column
            for column in expected
            if actual[column][0] != column
        }
        return df.withColumnsRenamed(renames).select(*expected)

    def convert(self, df: DataFrame) -> DataFrame:
        """Cast the declared columns of `df` to their declared types.

        Use this for a source with numeric keys, or timestamps in a format that `parse_timestamp`
        accepts; an unparseable timestamp becomes null. Casting is opt-in because a change in a
        column's type usually indicates an error.
        """
        casts = {}
        for name, dtype in df.dtypes:
            target_type = self.columns.get(name.lower(), dtype)
            if target_type == "timestamp_ntz" and dtype in ("string", "int", "bigint"):
                casts[name] = parse_timestamp(df[name])
            elif target_type != dtype:
                casts[name] = df[name].cast(target_type)
        return df.withColumns(casts)

    def path(self, data_dir: str) -> str:
        """Return the path of the table's Parquet file or directory in `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from `data_dir` and validate it against the declared schema."""
        return self.check(open_table(spark, data_dir, self.name))

    def stream(
        self, spark: SparkSession, data_dir: str, batch_bytes: int = DEFAULT_BATCH_BYTES
    ) -> DataFrame:
        """Stream the table's files in micro-batches with a soft size limit of `batch_bytes`.

        Existing files are validated first because a stream reads a missing column as nulls.
        """
        self.check(spark.read.parquet(self.path(data_dir)))
        # By default Spark ignores files last modified more than a week before the newest one.
        reader = spark.readStream.schema(self.schema).options(
            maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
        )
        if is_directory(spark, self.path(data_dir)):
            return reader.parquet(self.path(data_dir)).select(*self.columns)
        # The file source rejects the path of a single file, but accepts a glob that matches it.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by name from the first of these locations that exists.

    1. `<name>.parquet`, a file or a directory;
    2. `<name>`, a `StoredTable` or plain Parquet;
    3. a table or view in the session's catalog.

    The first two are relative to `data_dir`, unless `name` contains a slash and is itself a path.
    """
    path = name if "/" in name else f"{data_dir}/{name}"
    if exists(spark, f"{path}.parquet"):
        return spark.read.parquet(f"{path}.parquet")
    if exists(spark, f"{path}/commits"):
        return StoredTable(spark, path).read()
    if exists(spark, path) and not glob_names(spark, f"{path}/write=*"):
        return spark.read.parquet(path)
    if "/" not in name and spark.catalog.tableExists(name):
        return spark.table(name)
    raise FileNotFoundError(
        f"there is no finished table at {path}, nor such a catalog table"
    )


def with_partition_dates(activities: DataFrame) -> DataFrame:
    """Add `week_ending` and `load_date` so that jobs can prune other weeks and older loads."""
    dates = {
        "week_ending": week_ending("createdat"),
        "load_date": to_calendar_date("loaded_at"),
    }
    return activities.drop(*dates).withColumns(dates)


ACTIVITIES = SourceTable(
    "campaign_activities",
    {
        "activity_id": "bigint",
        "createdat": "timestamp_ntz",
        "type": "string",
        "email": "string",
        "campaignname": "string",
        "leadid": "bigint",
        "sequencestep": "int",
        "detail": "string",
        "loaded_at": "timestamp_ntz",
    },
    report_columns=("createdat", "type", "email", "campaignname"),
    split_by=("week_ending", "load_date"),
)

ACTIONS = SourceTable(
    "sequence_actions_history",
    {
        "action_id": "bigint",
        "sequence_id": "string",
        "lead_id": "string",
        "created_at": "timestamp_ntz",
        "action_type": "string",
        "status": "string",
        "trigger_type": "string",
        "message": "string",
        "updated_date": "date",
    },
    report_columns=(
        "sequence_id",
        "lead_id",
        "created_at",
        "action_type",
        "status",
        "trigger_type",
        "updated_date",
    ),
)

SEQUENCES = SourceTable(
    "outreach_sequences",
    {
        "uuid": "string",
        "twitter_oauth_id": "bigint",
        "sequence_name": "string",
        "status": "string",
        "updated_date": "date",
    },
    report_columns=("uuid", "twitter_oauth_id", "updated_date"),
)

DELIVERIES = SourceTable(
    "activity_deliveries",
    {"delivery_id": "bigint", "received_at": "timestamp_ntz", "payload": "string"},
)
