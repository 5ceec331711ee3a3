"""Stream progress: batch counts, consumed offset ranges and the offset ledger.

A ledger row commits `offset`, the next offset to read, for a consumer group
and a topic partition. All operators work on record coordinates only, so the
data they shuffle is a few numbers per record; the per-partition tables they
build hold one row per topic partition and are the only ones broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BATCH_SIZE = 500
COORDS = ["topic", "partition", "offset"]
LEDGER_KEY = ["groupid", "topic", "partitions"]


def with_batch(records: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Adds `batch_id`, the record offset divided by the batch size, rounded down."""
    return records.withColumn("batch_id", F.floor(F.col("offset") / F.lit(batch_size)).cast("bigint"))


def batch_count(records: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Distinct records per batch.

    One shuffle on batch_id carries only coordinates; a batch holds at most
    `batch_size` offsets per topic partition, so no batch is a hot key.
    """
    coords = with_batch(records.select(*COORDS), batch_size).repartition("batch_id")
    return (coords.dropDuplicates(["batch_id", *COORDS])
            .groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")))


def offset_ranges(records: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """[from_offset, until_offset) consumed per batch and topic partition.

    Copies of a record do not change a minimum or maximum, so no de-duplication.
    """
    return (with_batch(records.select(*COORDS), batch_size)
            .groupBy("batch_id", "topic", "partition")
            .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")))


def latest_commits(ledger: DataFrame, group: str | None = None, topics: list[str] | None = None) -> DataFrame:
    """The latest committed offset per group and topic partition.

    Latest by `updated_at`, ties going to the larger offset.
    """
    rows = ledger
    if group is not None:
        rows = rows.filter(F.col("groupid") == F.lit(group))
    if topics is not None:
        rows = rows.filter(F.col("topic").isin(*topics))
    return (rows.groupBy(*LEDGER_KEY)
            .agg(F.max_by("offset", F.struct("updated_at", "offset")).alias("offset")))


def partition_ends(records: DataFrame) -> DataFrame:
    """Earliest offset and end offset (largest plus one) per topic partition."""
    return (records.groupBy("topic", "partition")
            .agg(F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("end_offset")))


def resume_from_offsets(records: DataFrame, ledger: DataFrame, group: str,
                        topics: list[str]) -> tuple[DataFrame, DataFrame]:
    """Records from each partition's committed offset on, and the possible-loss report.

    A partition without a commit is read whole. Commits of other groups, other
    topics or partitions without records are ignored. The report lists commits
    that lie before the earliest record of their partition.
    """
    recs = records.filter(F.col("topic").isin(*topics))
    stored = (latest_commits(ledger, group, topics)
              .select("topic", F.col("partitions").alias("partition"), F.col("offset").alias("stored")))
    read = (recs.join(F.broadcast(stored), ["topic", "partition"], "left")
            .filter(F.col("stored").isNull() | (F.col("offset") >= F.col("stored")))
            .drop("stored"))
    loss = (partition_ends(recs).join(stored, ["topic", "partition"])
            .filter(F.col("stored") < F.col("earliest"))
            .select(F.lit(group).alias("groupid"), "topic", "partition", "stored", "earliest"))
    return read, loss


def distinct_coordinates(records: DataFrame) -> DataFrame:
    return records.select(*COORDS).dropDuplicates(COORDS)


def offsets_advance(stored: DataFrame, consumed: DataFrame, group: str) -> DataFrame:
    """Per partition, the larger of the stored offset and the consumed range's end.

    `stored` is `latest_commits` output; `consumed` the records of one batch.
    Partitions without consumed records keep their commit; new partitions get
    one only when records were consumed.
    """
    ends = (consumed.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("until_offset"))
            .select(F.lit(group).alias("groupid"), "topic", F.col("partition").alias("partitions"),
                    "until_offset"))
    return (stored.select(*LEDGER_KEY, F.col("offset").alias("stored"))
            .join(ends, LEDGER_KEY, "full_outer")
            .select(*LEDGER_KEY, F.greatest("stored", "until_offset").alias("offset")))


def offsets_replay_point(records: DataFrame, group: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Per partition, the start of its range in the latest batch, so a restart replays it.

    The latest batch is the largest batch_id present. A partition idle in that
    batch gets the end of its own latest range.
    """
    per_part = (with_batch(records.select(*COORDS), batch_size)
                .groupBy("topic", "partition")
                .agg(F.max("batch_id").alias("last_batch"),
                     F.min_by("offset", F.struct(-F.col("batch_id"), "offset")).alias("last_from"),
                     (F.max("offset") + 1).alias("until_offset")))
    # One row per topic partition: a global window over it is small.
    latest = F.max("last_batch").over(Window.partitionBy())
    return per_part.select(
        F.lit(group).alias("groupid"), "topic", F.col("partition").alias("partitions"),
        F.when(F.col("last_batch") == latest, F.col("last_from")).otherwise(F.col("until_offset")).alias("offset"))


def append_commits(ledger: DataFrame, commits: DataFrame, at: str | None = None) -> DataFrame:
    """The commit history with one new commit row per committed partition appended.

    `latest_commits` over the result reads the new values.
    """
    stamp = F.current_timestamp() if at is None else F.to_timestamp(F.lit(at))
    new_rows = commits.select("topic", F.col("partitions").cast("int"), "groupid", "offset",
                              stamp.alias("updated_at"))
    return ledger.select("topic", "partitions", "groupid", "offset", "updated_at").unionByName(new_rows)


def upsert_ledger(ledger: DataFrame, commits: DataFrame) -> DataFrame:
    """The current ledger: one row per group and topic partition, committed rows replaced.

    Rows of `commits` are inserted or replace the row of the same key; other
    rows keep their latest commit.
    """
    current = latest_commits(ledger)
    new = commits.select(*LEDGER_KEY, "offset")
    return current.join(new.select(*LEDGER_KEY), LEDGER_KEY, "left_anti").unionByName(new)


def consumer_lag(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Committed offset, end offset and lag per group and live topic partition."""
    pairs = ledger.select("groupid", "topic").distinct()
    ends = partition_ends(records).select("topic", F.col("partition").alias("partitions"), "end_offset")
    committed = latest_commits(ledger).withColumnRenamed("offset", "committed")
    return (pairs.join(ends, "topic")
            .join(committed, LEDGER_KEY, "left")
            .select(*LEDGER_KEY, "committed", "end_offset",
                    (F.col("end_offset") - F.col("committed")).alias("lag")))


def offset_loss_report(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Commits that point before the earliest retained record of their partition.

    A consumer resuming from such a commit has lost the records in between.
    """
    commits = latest_commits(ledger).withColumnRenamed("offset", "committed")
    ends = partition_ends(records).select("topic", F.col("partition").alias("partitions"), "earliest")
    return (commits.join(ends, ["topic", "partitions"])
            .filter(F.col("committed") < F.col("earliest"))
            .select(*LEDGER_KEY, "committed", "earliest", (F.col("earliest") - F.col("committed")).alias("lost")))


def starting_offsets_json(stored: DataFrame, records_earliest: DataFrame | None = None) -> str:
    """Kafka `startingOffsets` JSON for a new query, from `latest_commits` output.

    Partitions without a commit start at the earliest offset (-2). The table
    holds one row per topic partition, a bounded collect.
    """
    import json
    out: dict[str, dict[str, int]] = {}
    for r in stored.select("topic", "partitions", "offset").collect():
        out.setdefault(r.topic, {})[str(r.partitions)] = int(r.offset)
    if records_earliest is not None:
        for r in records_earliest.select("topic", "partition").distinct().collect():
            out.setdefault(r.topic, {}).setdefault(str(r.partition), -2)
    return json.dumps(out, sort_keys=True)


OFFSETS_PER_STRETCH = 1_000_000


def missing_offsets(records: DataFrame, stretch: int = OFFSETS_PER_STRETCH) -> DataFrame:
    """Every run [from_offset, until_offset) of offsets that no record of the topic partition has.

    before_at and after_at are the times of the records around the run. A
    partition is read in stretches of offsets, each in a task of its own; runs
    between stretches are found from the first and last record of each.
    """
    at = F.struct("offset", "timestamp")
    placed = records.select("topic", "partition", at.alias("here"), F.floor(F.col("offset") / stretch).alias("stretch"))
    inside = placed.withColumn("before", F.lag("here").over(
        Window.partitionBy("topic", "partition", "stretch").orderBy("here")))
    ends = (placed.groupBy("topic", "partition", "stretch").agg(F.min("here").alias("here"), F.max("here").alias("last"))
            .withColumn("before", F.lag("last").over(Window.partitionBy("topic", "partition").orderBy("stretch"))))
    columns = ["topic", "partition", "before", "here"]
    return (inside.select(*columns).unionByName(ends.select(*columns)).filter("here.offset > before.offset + 1")
            .select("topic", "partition", (F.col("before.offset") + 1).alias("from_offset"),
                    F.col("here.offset").alias("until_offset"), F.col("before.timestamp").alias("before_at"),
                    F.col("here.timestamp").alias("after_at")))
