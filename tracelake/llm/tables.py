"""Small helpers over DataFrames that several corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import run_dir


def written(frame: DataFrame, job: str) -> DataFrame:
    """The same rows read back from a table in the cluster's shared folder.

    It cuts the lineage, so a lost executor costs the tasks after it only.
    """
    spark = frame.sparkSession
    path = run_dir(spark, job)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def read_documents(spark: SparkSession, base: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(os.path.join(base, f"{table}.parquet"))


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """UTF-8 bytes of all texts, from which jobs derive a number of buckets of bounded size."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cuts a stream of rows sorted by `keys` into tables that hold whole groups of equal keys.

    One table holds about one batch, more only if a single group is longer.
    """
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is None:
            if held:
                yield pa.Table.from_batches(held)
            return
        if not batch.num_rows:
            continue
        held.append(batch)
        cut = _last_group_start(batch, keys)
        if cut or (len(held) > 1 and not _same_key(held[-2], batch, keys)):
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
            held = [batch.slice(cut)]


def _last_group_start(batch: pa.RecordBatch, keys: list[str]) -> int:
    changed = np.zeros(batch.num_rows, bool)
    for key in keys:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        changed[1:] |= values[1:] != values[:-1]
    found = np.flatnonzero(changed)
    return int(found[-1]) if len(found) else 0


def _same_key(left: pa.RecordBatch, right: pa.RecordBatch, keys: list[str]) -> bool:
    return all(left.column(key)[-1].equals(right.column(key)[0]) for key in keys)
