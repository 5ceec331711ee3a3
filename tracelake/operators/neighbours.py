"""The row before or after each row of a group, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRETCH = "_stretch"


def with_neighbour(rows: DataFrame, group: list[str], order: list[str], value: str, seconds: int, ahead: bool = False) -> DataFrame:
    """Adds `neighbour`, the `value` of the row before each one in its group, and `place`, which counts from 1.

    `order` starts with `timestamp`. With `ahead`, rows are taken from the last
    to the first. A group is put in order in stretches of so many `seconds`,
    each in a task of its own; only one row per stretch is then ordered over
    the whole group.
    """
    turned = lambda names: [F.col(name).desc() if ahead else F.col(name).asc() for name in names]
    placed = rows.withColumn(STRETCH, F.floor(F.unix_micros("timestamp") / F.lit(seconds * 1_000_000)))
    placed = placed.repartition(*group, STRETCH)
    last = (F.min_by if ahead else F.max_by)(F.struct(value), F.struct(*order))
    over_group = Window.partitionBy(*group).orderBy(*turned([STRETCH]))
    before = placed.groupBy(*group, STRETCH).agg(F.count("*").alias("_rows"), last.alias("_last")).select(
        *group, STRETCH, F.lag("_last").over(over_group).alias("_before"),
        (F.sum("_rows").over(over_group) - F.col("_rows")).alias("_earlier"))
    inside = Window.partitionBy(*group, STRETCH).orderBy(*turned(order))
    near = placed.withColumn("_near", F.lag(F.struct(value)).over(inside)).withColumn("_place", F.row_number().over(inside))
    return near.join(before, [*group, STRETCH]).select(
        *rows.columns, F.coalesce("_near", "_before")[value].alias("neighbour"), (F.col("_earlier") + F.col("_place")).alias("place"))
