"""Devices and phones seen in app requests: who belongs together, and when they were active."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components

GAP_MINUTES = 30


def identity_links(requests: DataFrame) -> DataFrame:
    """(kind, value, identity) of every device (`uuid`) and phone (`mobile`) in `requests`.

    A request that holds both links them. identity is the smallest kind:value of
    all members that a chain of links joins. Nulls and empty texts are no members.
    """
    name = lambda kind: F.when(F.col(kind) != "", F.concat(F.lit(f"{kind}:"), kind))
    pairs = requests.select(name("uuid").alias("a"), name("mobile").alias("b")).distinct()
    links = pairs.select(F.coalesce("a", "b").alias("a"), F.coalesce("b", "a").alias("b")).dropna()
    kind = F.substring_index("node", ":", 1)
    return connected_components(links).select(
        kind.alias("kind"), F.expr("substring(node, length(substring_index(node, ':', 1)) + 2)").alias("value"),
        F.col("root").alias("identity"))


def device_sessions(calls: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """(uuid, started_at, ended_at, calls, last_connector) of every session in `calls` (uuid, timestamp, connector).

    Calls of a device that follow one another by at most the gap are one session.
    Calls within one gap-long slot of time always are, so they are first summed
    up per slot, which aggregates partially; only slots are then put in order.
    A device's slots are bounded by the time covered, however many calls it makes.
    """
    gap = gap_minutes * 60_000_000
    slot = F.floor(F.unix_micros("timestamp") / F.lit(gap))
    slots = (calls.filter(F.col("uuid") != "").groupBy("uuid", slot.alias("slot"))
             .agg(F.min("timestamp").alias("low"), F.max("timestamp").alias("high"), F.count("*").alias("calls"),
                  F.max(F.struct("timestamp", "connector")).alias("last")))
    by_time = Window.partitionBy("uuid").orderBy("slot")
    before = F.lag("high").over(by_time)
    starts = F.coalesce(F.unix_micros("low") - F.unix_micros(before) > gap, F.lit(True)).cast("int")
    return (slots.withColumn("starts", starts).withColumn("session", F.sum("starts").over(by_time))
            .groupBy("uuid", "session")
            .agg(F.min("low").alias("started_at"), F.max("high").alias("ended_at"), F.sum("calls").alias("calls"),
                 F.max("last")["connector"].alias("last_connector"))
            .drop("session"))
