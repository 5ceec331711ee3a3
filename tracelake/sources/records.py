"""Record streams and landed record tables.

Records carry the fixed envelope of a partitioned log topic. Batch jobs read a
landed table of them; streaming jobs read a Kafka topic or, offline, a folder
of landed files with the same schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, "
                   "key string, value string")
ENVELOPE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Reads landed records with the fixed envelope schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path).select(*ENVELOPE_COLUMNS)


def record_stream(spark: SparkSession, topics: list[str], *, path: str | None = None,
                  bootstrap_servers: str | None = None, max_per_trigger: int | None = None,
                  options: dict[str, str] | None = None) -> DataFrame:
    """Subscribes to `topics` from the earliest record, with text keys and values.

    With `bootstrap_servers` the source is Kafka; otherwise `path` names landed
    Parquet files of the envelope schema, read oldest first.
    """
    if bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", ",".join(topics))
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "true"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        raw = reader.load()
        return raw.select("topic", "partition", "offset", "timestamp",
                          F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"))
    if path is None:
        raise ValueError("record_stream needs a path or bootstrap servers")
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("latestFirst", "false")
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return (reader.parquet(path).select(*ENVELOPE_COLUMNS)
            .filter(F.col("topic").isin(*topics)))


def record_project(records: DataFrame, with_key: bool = True) -> DataFrame:
    """Keeps the value, or the key and the value, of every record."""
    return records.select("key", "value") if with_key else records.select("value")


def landed_record_dedupe(records: DataFrame) -> DataFrame:
    """One row per record coordinates; rows equal there are equal in every column.

    That promise makes a hash-based `distinct` over all columns exact.
    """
    return records.distinct()


def record_publish(records: DataFrame, topic: str, *, path: str | None = None,
                   bootstrap_servers: str | None = None, batch: str = "0") -> None:
    """Publishes keyed text records to `topic`: Kafka, or a folder sink of the same shape.

    The folder sink writes `<path>/topic=<topic>/batch=<batch>` and replaces it
    when the same batch is published again, so a rerun does not duplicate.
    Kafka delivery is at least once.
    """
    out = records.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if bootstrap_servers:
        (out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
        return
    if path is None:
        raise ValueError("record_publish needs a path or bootstrap servers")
    out.write.mode("overwrite").parquet(os.path.join(path, f"topic={topic}", f"batch={batch}"))
