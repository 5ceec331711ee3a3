"""From landed log records to framed trace items.

A trace line holds a marker naming its kind, a JSON payload and a flow number.
The steps run as narrow projections and filters; the only shuffle is the
removal of records landed twice, done after the cheap substring filter so that
noise lines never cross the network.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json import is_json_object
from ..functions.time import utc_date

COORDS = ["topic", "partition", "offset"]


@dataclass(frozen=True)
class TraceKind:
    name: str
    marker: str
    rank: int
    family: str
    prefix: str


@dataclass(frozen=True)
class TraceRules:
    """Markers, frame widths and filters of the trace log format."""

    kinds: tuple[TraceKind, ...] = (
        TraceKind("app_request", "DeString", 0, "app", "req."),
        TraceKind("app_response", "responseToapp", 1, "app", "rep."),
        TraceKind("partner_request", "requestToMucfc", 2, "partner", "req."),
        TraceKind("partner_response", "respFromMucfc", 3, "partner", "rep."),
    )
    # Kind framed by splitting on `delimiter`; the others use fixed widths.
    delimited_kind: str = "app_request"
    delimiter: str = "="
    # Every kept line must hold all of these and none of `none_of`.
    all_of: tuple[str, ...] = ("flowNo",)
    none_of: tuple[str, ...] = ("facePhoto", "backPhoto")
    # Fixed-width frame: the key is the last `key_width` characters, and the
    # payload ends `tail_width` characters before the end of the line.
    key_width: int = 36
    tail_width: int = 44
    bad_key_char: str = "="
    placeholder_flow: str = field(default="ffffffff-ffff-4fff-bfff-ffffffffffff")

    def kind(self, name: str) -> TraceKind:
        return next(k for k in self.kinds if k.name == name)


DEFAULT_RULES = TraceRules()


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per record coordinates; copies landed by a replay go.

    Records equal in coordinates are equal in every column, so a plain
    `distinct` gives one row per coordinates. It plans as a hash aggregate,
    where `dropDuplicates` on a subset would keep variable-width values in its
    buffers and fall back to sorting.
    """
    return records.distinct()


def log_filter(records: DataFrame, rules: TraceRules = DEFAULT_RULES, dedupe: bool = True) -> DataFrame:
    """Keeps lines with a trace marker and a flow number but no photo.

    Case-sensitive substring tests anywhere in the line; records equal in
    coordinates count once. The filter runs before the de-duplication shuffle,
    which `dedupe=False` skips for consumers indifferent to copies.
    """
    v = F.col("value")
    any_marker = None
    for k in rules.kinds:
        c = v.contains(k.marker)
        any_marker = c if any_marker is None else (any_marker | c)
    cond = any_marker
    for s in rules.all_of:
        cond = cond & v.contains(s)
    for s in rules.none_of:
        cond = cond & ~v.contains(s)
    kept = records.select("topic", "partition", "offset", "timestamp", "value").filter(cond)
    return dedupe_records(kept) if dedupe else kept


def log_classify(kept: DataFrame, rules: TraceRules = DEFAULT_RULES) -> DataFrame:
    """One row per (line, kind) for every marker the line holds."""
    v = F.col("value")
    kinds = F.array_compact(F.array(*[
        F.when(v.contains(k.marker), F.struct(F.lit(k.name).alias("kind"), F.lit(k.rank).alias("rank")))
        for k in rules.kinds
    ]))
    return (kept.withColumn("_k", F.explode(kinds))
            .select(*[c for c in kept.columns], F.col("_k.kind").alias("kind"), F.col("_k.rank").alias("rank")))


def _marker_of(rules: TraceRules) -> Column:
    expr = None
    for k in rules.kinds:
        expr = (F.when(F.col("kind") == k.name, F.lit(k.marker)) if expr is None
                else expr.when(F.col("kind") == k.name, F.lit(k.marker)))
    return expr


def frame_items(items: DataFrame, rules: TraceRules = DEFAULT_RULES) -> DataFrame:
    """Cuts flow number and payload out of every classified item.

    Adds `flow_no`, `payload` (both null when the item cannot be framed) and
    `reason`: bad_frame, bad_key, bad_json or null for a readable item.
    """
    v = F.col("value")
    is_delimited = F.col("kind") == rules.delimited_kind

    pieces = F.split(v, rules.delimiter, -1)
    piece1 = F.get(pieces, 1)
    d_key = F.get(pieces, 3)
    d_ok = F.coalesce((F.size(pieces) >= 4) & (F.length(d_key) > 0) & (F.length(piece1) >= 5), F.lit(False))
    d_payload = piece1.substr(F.lit(2), F.length(piece1) - 5)

    n = F.length(v)
    marker = _marker_of(rules)
    start = F.instr(v, marker) + F.length(marker) + 1
    end = n - rules.tail_width
    m_ok = F.coalesce((n >= rules.key_width) & (end >= start), F.lit(False))
    m_payload = v.substr(start, end - start + 1)
    m_key = v.substr(n - rules.key_width + 1, F.lit(rules.key_width))

    framed = F.when(is_delimited, d_ok).otherwise(m_ok)
    flow_no = F.when(framed, F.when(is_delimited, d_key).otherwise(m_key))
    payload = F.when(framed, F.when(is_delimited, d_payload).otherwise(m_payload))
    out = items.withColumn("flow_no", flow_no).withColumn("payload", payload)
    reason = (F.when(F.col("flow_no").isNull(), F.lit("bad_frame"))
              .when(F.col("flow_no").contains(rules.bad_key_char), F.lit("bad_key"))
              .when(~is_json_object(F.col("payload")), F.lit("bad_json")))
    return out.withColumn("reason", reason)


def log_frame_delimited(classified: DataFrame, rules: TraceRules = DEFAULT_RULES) -> DataFrame:
    """Framed app-request items: the '='-split layout."""
    f = frame_items(classified.filter(F.col("kind") == rules.delimited_kind), rules)
    return f.filter(F.col("flow_no").isNotNull()).select(*COORDS, "flow_no", "payload")


def log_frame_marker(classified: DataFrame, rules: TraceRules = DEFAULT_RULES) -> DataFrame:
    """Framed items of the fixed-width kinds."""
    f = frame_items(classified.filter(F.col("kind") != rules.delimited_kind), rules)
    return f.filter(F.col("flow_no").isNotNull()).select(*COORDS, "kind", "flow_no", "payload")


def flow_key_guard(framed: DataFrame, rules: TraceRules = DEFAULT_RULES) -> DataFrame:
    """Every framed item with `key_ok`, false when the cut key holds '='."""
    return (framed.filter(F.col("flow_no").isNotNull())
            .select(*COORDS, "kind", "flow_no",
                    (~F.col("flow_no").contains(rules.bad_key_char)).alias("key_ok")))


def trace_rejects(framed: DataFrame) -> DataFrame:
    """Items that cannot be framed, keyed or parsed, with the first failing reason.

    Holds coordinates and the record time, never the raw line.
    """
    return framed.filter(F.col("reason").isNotNull()).select(*COORDS, "kind", "reason", "timestamp")


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Rejected items per UTC day of the record time, kind and reason."""
    return (rejects.groupBy(utc_date("timestamp").alias("day"), "kind", "reason")
            .agg(F.count(F.lit(1)).alias("items")))


def reject_samples(rejects: DataFrame, per_group: int = 20) -> DataFrame:
    """The first `per_group` rejected items by coordinates per UTC day, kind and reason.

    Coordinates only, never the raw line. `row_number() <= n` lets Spark keep
    a partial per-group limit before the shuffle, so a flood of one reason
    sends at most `per_group` rows per map task.
    """
    from pyspark.sql import Window
    day = utc_date("timestamp")
    w = Window.partitionBy("day", "kind", "reason").orderBy(*COORDS)
    return (rejects.select(day.alias("day"), "kind", "reason", *COORDS)
            .withColumn("sample", F.row_number().over(w))
            .filter(F.col("sample") <= per_group))
