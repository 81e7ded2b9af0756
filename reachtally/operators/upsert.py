"""Upsert rows into a stored table by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reachtally.operators.joins import lookup_join
from reachtally.operators.tally import union_by_name
from reachtally.sources.stored_table import StoredTable


def upsert(
    table: StoredTable,
    updates: DataFrame,
    keys: Sequence[str],
    replaced: DataFrame | None = None,
) -> None:
    """Upsert `updates` into a partitioned table, replacing all rows with the same non-null keys.

    If a key can move between partitions, pass the keys and partition values of the existing rows as
    `replaced`. Only affected partitions are rewritten, and nothing is committed if there are none.
    `updates` is read more than once, so materialise it first if it is expensive to compute.
    """
    replaced = updates if replaced is None else replaced
    if partitions := table.partitions_of(union_by_name(updates, replaced)):
        unchanged = lookup_join(
            table.read(partitions), replaced.select(*keys), keys, "left_anti"
        )
        table.replace_partitions(updates.unionByName(unchanged), partitions)
