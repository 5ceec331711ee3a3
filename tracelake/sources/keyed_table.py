"""Stored tables that merges keep current.

Rows lie in buckets by a hash of their key. A merge writes new files for the
buckets it touches, and then one small list that says where the files of every
bucket are. Readers follow the newest finished list: they never see half a
merge, and a merge that was stopped anywhere leaves the table as it was.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import drop_folder

BUCKET = "key_bucket"
# One task merges a bucket: it can sort so many rows without spilling them.
ROWS_PER_BUCKET = 500_000
FIRST_BUCKETS = 8
# New rows of a key with more of them than this are combined before they meet the stored ones.
CROWDED_ROWS = 100_000
PACKED = "_rows"
Transform = Callable[[DataFrame], DataFrame]


class Bucket(NamedTuple):
    """Where the files of one of `of` buckets are, and how many rows it has."""

    bucket: int
    of: int
    folder: str
    rows: int


class KeyedTable:
    """A table of rows by `key`, with views that are derived from it bucket by bucket.

    A `packed` table stores all rows of a key as one, in the array column PACKED.
    It suits keys that keep few rows each, and makes merges move much less.
    A view is a function of the stored rows, packed ones as such, with the columns
    by which its files are sorted. It must work row by row.
    One writer at a time: a second one fails instead of overwriting the first.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str], views: dict[str, tuple[Transform, list[str]]] | None = None,
                 rows_per_bucket: int = ROWS_PER_BUCKET, packed: bool = False):
        self.spark, self.path, self.key, self.packed = spark, path, key, packed
        self.views, self.rows_per_bucket = views or {}, rows_per_bucket
        self._made: list[str] = []

    def _lists(self) -> tuple[object, str, list[str]]:
        """The file system, the folder of bucket lists, and their names, oldest first."""
        folder = os.path.join(self.path, "buckets")
        files = self._path(folder).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        files.mkdirs(self._path(folder))
        names = [status.getPath().getName() for status in files.listStatus(self._path(folder))]
        return files, folder, sorted(name for name in names if name.endswith(".json"))

    def _path(self, text: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(text)

    def _buckets(self) -> list[Bucket]:
        files, folder, names = self._lists()
        if not names:
            return []
        stream = files.open(self._path(os.path.join(folder, names[-1])))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return [Bucket(*values) for values in json.loads(text)]

    def _commit(self, buckets: list[Bucket]) -> None:
        """Writes the next list under another name first, so that readers find it whole or not at all."""
        files, folder, names = self._lists()
        number = int(names[-1].split(".")[0]) + 1 if names else 0
        draft = self._path(os.path.join(folder, f"{uuid.uuid4().hex}.draft"))
        stream = files.create(draft)
        stream.write(bytearray(json.dumps(buckets).encode()))
        stream.close()
        if not files.rename(draft, self._path(os.path.join(folder, f"{number:010d}.json"))):
            raise RuntimeError(f"another writer has changed the table at {self.path}")

    def _read(self, rows: list[Bucket], view: str, schema: StructType | None = None) -> DataFrame | None:
        """All folders are read by one schema, as their packed columns may lie in different orders."""
        folders: dict[str, list[str]] = {}
        for row in rows:
            folders.setdefault(row.folder, []).append(os.path.join(self.path, row.folder, view, f"{BUCKET}={row.bucket}"))
        found = None
        for folder, paths in folders.items():
            reader = self.spark.read.option("basePath", os.path.join(self.path, folder, view))
            part = (reader.schema(schema) if schema else reader).parquet(*paths)
            schema = part.schema
            found = part if found is None else found.unionByName(part)
        return found

    def read(self, view: str = "rows") -> DataFrame | None:
        """The rows, or one of the views; None before the first merge."""
        found = self._read(self._buckets(), view)
        if found is None:
            return None
        return self._unpack(found.drop(BUCKET)) if view == "rows" else found.drop(BUCKET)

    def _others(self, rows: DataFrame) -> Column:
        return F.struct(*[c for c in rows.columns if c not in self.key])

    def _unpack(self, stored: DataFrame) -> DataFrame:
        return stored.select(*self.key, F.inline(PACKED)) if self.packed else stored

    def _bucket(self, count: int) -> Column:
        """The bucket of a row: also the partition that repartition(count, *key) sends it to."""
        return F.pmod(F.hash(*self.key), F.lit(count)).cast("int")

    def merge(self, new: DataFrame, combine: Transform) -> None:
        """Replaces the rows of every bucket that `new` touches by combine(stored rows and new rows).

        `new` is read twice, so it should be a stored table. `combine` must not
        depend on order and must keep a row that is combined with itself, so that
        a merge can be repeated. It should group by the key and more columns, if
        any: rows come to it dealt out by the key, so that it needs no shuffle.
        Buckets double when they would grow too large.
        """
        stored = self._buckets()
        of = stored[0].of if stored else FIRST_BUCKETS
        counted = new.groupBy(*self.key).agg(F.count("*").alias("_n"))
        arriving = counted.groupBy(self._bucket(of).alias(BUCKET)).agg(
            F.sum(F.least("_n", F.lit(CROWDED_ROWS))).alias("rows"),
            F.collect_list(F.when(F.col("_n") > CROWDED_ROWS, F.xxhash64(*self.key))).alias("crowded")).collect()
        if not arriving:
            return
        size, grown = sum(row.rows for row in (*stored, *arriving)), of
        while size > grown * self.rows_per_bucket:
            grown *= 2
        touched = {row[BUCKET] for row in arriving}
        rewritten = [row for row in stored if row.bucket in touched or grown != of]
        crowded = [key for row in arriving for key in row.crowded]
        if crowded:
            is_crowded = F.xxhash64(*self.key).isin(crowded)
            new = new.filter(~is_crowded).unionByName(combine(new.filter(is_crowded)))
        if self.packed:
            new = new.select(*self.key, F.array(self._others(new)).alias(PACKED))
        old = self._read(rewritten, "rows", new.schema if self.packed else None)
        met = old.drop(BUCKET).unionByName(new) if old is not None else new
        rows = combine(self._unpack(met.repartition(grown, *self.key)))
        if self.packed:
            rows = rows.groupBy(*self.key).agg(F.collect_list(self._others(rows)).alias(PACKED))
        folder = uuid.uuid4().hex
        self._made.append(folder)
        root = os.path.join(self.path, folder)
        rows = rows.withColumn(BUCKET, self._bucket(grown))
        self._write(rows, os.path.join(root, "rows"), self.key)
        written = self.spark.read.schema(rows.schema).parquet(os.path.join(root, "rows"))
        for name, (view, order) in self.views.items():
            self._write(view(written.drop(BUCKET)).withColumn(BUCKET, self._bucket(grown)), os.path.join(root, name), order)
        number = F.sum(F.size(PACKED)) if self.packed else F.count("*")
        current = [Bucket(row[0], grown, folder, row[1]) for row in written.groupBy(BUCKET).agg(number).collect()]
        current += [row for row in stored if row not in rewritten]
        self._commit(current)
        self._drop_superseded({row.folder for row in current + stored})

    def _write(self, rows: DataFrame, path: str, order: list[str]) -> None:
        """Sorted files, each of one bucket. Merges write most rows again and again, so they are compressed well."""
        rows.sortWithinPartitions(BUCKET, *order).write.option("compression", "zstd").partitionBy(BUCKET).parquet(path)

    def _drop_superseded(self, used: set[str]) -> None:
        """Removes folders that this object wrote and that neither the newest list nor the one before it names."""
        for folder in [made for made in self._made if made not in used]:
            drop_folder(self.spark, os.path.join(self.path, folder))
            self._made.remove(folder)
