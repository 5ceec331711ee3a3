"""Everything that was logged for a flow, in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .logs import COORDS, DEFAULT_RULES, TraceRules
from .neighbours import with_neighbour

FLOW_LABEL = "flowNo="
OTHER_KIND = "other"
# The level is the word after the thread name: "... [exec-1] ERROR Gateway - ...".
LEVEL = r"\] ([^ ]*) "
STRETCH_SECONDS = 60


def flow_timeline(records: DataFrame, rules: TraceRules = DEFAULT_RULES, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """One row per record that names a flow, errors and noise included, with its place and the time since the one before.

    The flow number follows the last label of the line and has the form of a
    UUID's characters. kind is that of the first trace marker in the line.
    Lines are cut to these few columns before anything is shuffled.
    """
    value = F.col("value")
    flow_no = F.substring(F.substring_index(value, FLOW_LABEL, -1), 1, rules.key_width)
    marker = F.regexp_extract(value, "|".join(kind.marker for kind in rules.kinds), 0)
    kind = F.coalesce(*[F.when(marker == k.marker, F.lit(k.name)) for k in rules.kinds], F.lit(OTHER_KIND))
    lines = (records.filter(value.contains(FLOW_LABEL))
             .select(*COORDS, "timestamp", flow_no.alias("flow_no"), kind.alias("kind"),
                     F.when(value.rlike(LEVEL), F.regexp_extract(value, LEVEL, 1)).alias("level"))
             .filter(F.col("flow_no").rlike(rf"\A[0-9A-Fa-f-]{{{rules.key_width}}}\z")).distinct())
    placed = with_neighbour(lines, ["flow_no"], ["timestamp", *COORDS], "timestamp", stretch_seconds)
    elapsed = F.floor((F.unix_micros("timestamp") - F.unix_micros("neighbour")) / 1000)
    return placed.select("flow_no", F.col("place").alias("pos"), "timestamp", elapsed.alias("elapsed_ms"), "kind", "level", *COORDS)
