"""A stated set of queries against all rows of a table, one block of rows per task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

BITMAP_BITS = 23


def block_count(frame: DataFrame, units: int, units_per_block: int) -> int:
    """Blocks of bounded size, and at least one for each shuffle partition of the session."""
    return max(int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-units // units_per_block))


def against_blocks(rows: DataFrame, queries: DataFrame, blocks: int,
                   search: Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
                   schema: str) -> DataFrame:
    """The rows that `search` returns for every block of `rows` and all `queries`.

    Rows are dealt to blocks by a hash of their first column. A task holds one
    block, from which `search` can build an index, and reads the queries past it
    batch by batch, so neither side is broadcast or has to fit in memory whole.
    """
    row, query = F.struct(*rows.columns), F.struct(*queries.columns)
    absent = lambda frame, value: F.lit(None).cast(frame.select(value).schema[0].dataType)
    dealt = rows.select(F.pmod(F.xxhash64(F.col(rows.columns[0])), F.lit(blocks)).cast("int").alias("block"),
                        F.lit(False).alias("asks"), row.alias("row"), absent(queries, query).alias("query"))
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                           F.lit(True).alias("asks"), absent(rows, row).alias("row"), query.alias("query"))

    def of_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, left = [], iter(batches)
        for batch in left:
            cut = batch.num_rows - (batch.column("asks").true_count)
            if cut:
                held.append(_fields(batch.slice(0, cut), "row"))
            if cut < batch.num_rows:
                if held:
                    asking = chain([batch.slice(cut)], left)
                    yield from search(pa.Table.from_batches(held), (_fields(b, "query") for b in asking))
                return

    return (dealt.unionByName(asked).repartitionById(blocks, "block").sortWithinPartitions("asks")
            .mapInArrow(of_block, schema))


def _fields(batch: pa.RecordBatch, column: str) -> pa.RecordBatch:
    values = batch.column(column)
    return pa.RecordBatch.from_arrays(values.flatten(), [field.name for field in values.type])


def bitmap(hashes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size (1 MB) with the bit of every 64-bit hash in the only column of `hashes`.

    It spares a shuffle most rows that have no partner; it never drops one that has.
    """
    value = F.col(hashes.columns[0])
    word = F.shiftrightunsigned(value, 6).bitwiseAND(F.lit((1 << BITMAP_BITS - 6) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(F.lit(63)).cast("int"))
    found = hashes.filter(value.isNotNull()).groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(1 << BITMAP_BITS - 6, np.uint64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return words


def in_bitmap(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for every hash whose bit is set."""
    hashes = hashes.view(np.uint64)
    word = words[(hashes >> np.uint64(6)) & np.uint64(len(words) - 1)]
    return (word >> (hashes & np.uint64(63)) & np.uint64(1)).astype(bool)
