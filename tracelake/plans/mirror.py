"""A current copy of database tables, kept by applying their change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import is_json_object
from ..operators.changes import COORDS, changed_rows
from ..operators.neighbours import with_neighbour
from ..sources.keyed_table import ROWS_PER_BUCKET, KeyedTable

ROW_KEY = ["database", "table_name", "id"]
ORDER = ["timestamp", *COORDS, "pos"]
APPLIED = ["INSERT", "UPDATE", "DELETE"]
HISTORY_STRETCH_SECONDS = 3600


def keyed_changes(records: DataFrame) -> DataFrame:
    """Changed rows of inserts, updates and deletes with the row's `id`, null if it has none."""
    return changed_rows(records, keep=("timestamp",)).filter(F.col("op_type").isin(*APPLIED)).withColumn(
        "id", F.try_element_at("fields", F.lit("id")))


def rejected_changes(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Coordinates of events that do not parse (pos null) and of changed rows without a whole key."""
    unread = records.filter(~F.coalesce(is_json_object(F.col("value")), F.lit(False))).select(
        *COORDS, F.lit(None).cast("int").alias("pos"), F.lit("bad_json").alias("reason"))
    keyless = changes.filter(F.array_contains(F.array(*[F.col(c).isNull() for c in ROW_KEY]), True))
    return unread.unionByName(keyless.select(*COORDS, "pos", F.lit("no_key").alias("reason"))).distinct()


def latest_changes(changes: DataFrame) -> DataFrame:
    """The latest change of every database row. Deleted rows stay as such, so that older events cannot bring them back."""
    last = F.max_by(F.struct("op_type", "fields", *ORDER), F.struct(*ORDER)).alias("last")
    return changes.groupBy(*ROW_KEY).agg(last).select(*ROW_KEY, "last.*")


def row_versions(changes: DataFrame, stretch_seconds: int = HISTORY_STRETCH_SECONDS) -> DataFrame:
    """What every database row held over time: one version per stretch of time with equal fields.

    valid_to is null for the version that still holds. Events that change nothing
    start no version, and of several events at one time the last counts. Fields
    are compared as sorted entries, since maps have no equality.
    """
    last = F.max_by(F.struct("op_type", "fields"), F.struct(*COORDS, "pos")).alias("last")
    moments = changes.dropna(subset=ROW_KEY).groupBy(*ROW_KEY, "timestamp").agg(last)
    held = F.when(F.col("last.op_type") != "DELETE", F.array_sort(F.map_entries("last.fields")))
    states = moments.select(*ROW_KEY, "timestamp", held.alias("held"))
    changed = (with_neighbour(states, ROW_KEY, ["timestamp"], "held", stretch_seconds)
               .filter(~F.col("held").eqNullSafe(F.col("neighbour"))).select(*states.columns))
    ended = with_neighbour(changed, ROW_KEY, ["timestamp"], "timestamp", stretch_seconds, ahead=True)
    return ended.filter(F.col("held").isNotNull()).select(
        *ROW_KEY, F.col("timestamp").alias("valid_from"), F.col("neighbour").alias("valid_to"),
        F.map_from_entries("held").alias("fields"))


class DatabaseMirror:
    """The stored tables at `path`; events may be applied in any order and more than once."""

    def __init__(self, spark: SparkSession, path: str, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.table = KeyedTable(spark, path, ROW_KEY, rows_per_bucket=rows_per_bucket)

    def apply(self, changes: DataFrame) -> None:
        """Applies the stored output of `keyed_changes`; rows without a whole key are left out."""
        self.table.merge(changes.dropna(subset=ROW_KEY).select(*ROW_KEY, "op_type", "fields", *ORDER), latest_changes)

    def rows(self) -> DataFrame | None:
        """(database, table_name, id, fields) of every row that exists now; None before the first event."""
        found = self.table.read()
        return found.filter(F.col("op_type") != "DELETE").select(*ROW_KEY, "fields") if found is not None else None
