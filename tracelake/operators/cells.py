"""Flattening trace payloads into cells.

Every readable item becomes an ordered array of (qualifier, value) entries,
built with JSON and higher-order array functions. Within one line, the later
of two equal qualifiers replaces the earlier and a JSON null emits nothing.
The array is exploded once; no step here shuffles.

Higher-order functions are evaluated without Spark's common-subexpression
elimination, so every parse (the payload by its kind's schema, each liftable
child) is first materialised as a column, and the array expressions read only
those columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json import (entries, entry, is_json_object, parse_struct, positioned, prefixed, text_map,
                              with_last_wins, without_nulls)
from ..functions.time import epoch_millis_text
from .logs import COORDS, DEFAULT_RULES, TraceRules

DATE_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
MINUTE_PATTERN = "yyyyMMddHHmm"

# The four profile objects of an app response that are replaced by their own keys.
LIFTED_CHILDREN = ("idCardInfo", "basicInfo", "emergRelativesInfo", "permanentAddress")
# Keys removed from an app response's `response` object, one level deep.
RESPONSE_DROPPED = ("encryptedData",)
# The partner request child lifted into its parent.
PARTNER_LIFTED = "bizContent"
# Top-level keys removed from partner responses.
PARTNER_RESPONSE_DROPPED = ("encryptKey", "sign")

APP_REQUEST_SCHEMA = ("struct<call:string,timestamp:string,"
                      "args:struct<deviceInfo:map<string,string>,body:map<string,string>>>")
APP_RESPONSE_SCHEMA = ("struct<cost:string,returnCode:string,returnMsg:string,"
                       "response:map<string,string>>")



def _empty() -> Column:
    return F.array().cast("array<struct<q:string,v:string>>")


def _object_or_null(v: Column) -> Column:
    """The members of a value that is an object or a string holding one; else null."""
    return F.when(is_json_object(v), text_map(v))


def with_parsed(items: DataFrame) -> DataFrame:
    """Adds each readable item's payload parsed once, by the schema of its kind.

    `_req` (app request struct), `_rsp` (app response struct), `_top` (partner
    top-level map), `_child0`..`_child3` (the app response's liftable profile
    objects) and `_biz` (the partner request's liftable business content).
    """
    kind = F.col("kind")
    payload = F.col("payload")
    parsed = items.select(
        "*",
        F.when(kind == "app_request", parse_struct(payload, APP_REQUEST_SCHEMA)).alias("_req"),
        F.when(kind == "app_response", parse_struct(payload, APP_RESPONSE_SCHEMA)).alias("_rsp"),
        F.when(kind.isin("partner_request", "partner_response"), text_map(payload)).alias("_top"))
    response = F.col("_rsp.response")
    return parsed.select(
        "*",
        *[_object_or_null(F.try_element_at(response, F.lit(c))).alias(f"_child{i}")
          for i, c in enumerate(LIFTED_CHILDREN)],
        F.when(kind == "partner_request",
               _object_or_null(F.try_element_at(F.col("_top"), F.lit(PARTNER_LIFTED)))).alias("_biz"))


def app_request_entries() -> Column:
    """dateTime, connector, then the keys of args.deviceInfo and args.body."""
    s = F.col("_req")
    return F.concat(
        entry("dateTime", epoch_millis_text(s["timestamp"], DATE_TIME_PATTERN)),
        entry("connector", s["call"]),
        entries(s["args"]["deviceInfo"]),
        entries(s["args"]["body"]),
    )


def response_lift_entries(drop: tuple[str, ...] = ()) -> Column:
    """Lifted profile objects in child order, then the remaining keys of `response`.

    A child is lifted when it is an object or a string holding one; otherwise it
    stays an ordinary key.
    """
    lifted = [entries(F.col(f"_child{i}")) for i in range(len(LIFTED_CHILDREN))]

    def remains(e: Column) -> Column:
        was_lifted = None
        for i, c in enumerate(LIFTED_CHILDREN):
            one = (e["q"] == F.lit(c)) & F.col(f"_child{i}").isNotNull()
            was_lifted = one if was_lifted is None else (was_lifted | one)
        cond = ~was_lifted
        return cond & ~e["q"].isin(*drop) if drop else cond

    return F.concat(*lifted, F.filter(entries(F.col("_rsp.response")), remains))


def app_response_entries() -> Column:
    """cost, returnCode, returnMsg, then the lifted `response` without its blob."""
    s = F.col("_rsp")
    return F.concat(
        entry("cost", s["cost"]),
        entry("returnCode", s["returnCode"]),
        entry("returnMsg", s["returnMsg"]),
        F.coalesce(response_lift_entries(RESPONSE_DROPPED), _empty()),
    )


def partner_request_entries() -> Column:
    """The keys of bizContent, then every other top-level key."""
    rest = F.filter(entries(F.col("_top")),
                    lambda e: ~((e["q"] == PARTNER_LIFTED) & F.col("_biz").isNotNull()))
    return F.concat(entries(F.col("_biz")), rest)


def partner_response_entries() -> Column:
    """Every top-level key but the encryption key and the signature."""
    return F.filter(entries(F.col("_top")), lambda e: ~e["q"].isin(*PARTNER_RESPONSE_DROPPED))


def kind_entries(rules: TraceRules = DEFAULT_RULES) -> Column:
    """Prefixed entries of one parsed item, JSON nulls dropped, before de-duplication."""
    builders = {
        "app_request": app_request_entries,
        "app_response": app_response_entries,
        "partner_request": partner_request_entries,
        "partner_response": partner_response_entries,
    }
    expr = None
    for k in rules.kinds:
        arr = prefixed(without_nulls(builders[k.name]()), k.prefix)
        cond = F.col("kind") == k.name
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    return expr


def family_of(rules: TraceRules = DEFAULT_RULES) -> Column:
    expr = None
    for k in rules.kinds:
        cond = F.col("kind") == k.name
        expr = F.when(cond, F.lit(k.family)) if expr is None else expr.when(cond, F.lit(k.family))
    return expr


def trace_cells(framed: DataFrame, rules: TraceRules = DEFAULT_RULES) -> DataFrame:
    """Cells of every readable item: one row per (record, kind, qualifier).

    Keeps `timestamp`, `rank` and `pos`, the write order readers need.
    """
    readable = framed.filter(F.col("reason").isNull()).select(
        *COORDS, "timestamp", "kind", "rank", "flow_no", "payload", family_of(rules).alias("family"))
    deduped = with_last_wins(with_parsed(readable), kind_entries(rules), "_entries")
    return (deduped
            .select(*COORDS, "timestamp", "kind", "rank", "flow_no", "family",
                    F.explode(positioned(F.col("_entries"))).alias("e"))
            .select(*COORDS, "kind", "flow_no", "family",
                    F.col("e.q").alias("qualifier"), F.col("e.v").alias("value"),
                    "timestamp", "rank", F.col("e.pos").alias("pos")))


def cells_of_kind(framed: DataFrame, kind: str, rules: TraceRules = DEFAULT_RULES) -> DataFrame:
    """The cells of one kind, as (coordinates, flow_no, qualifier, value)."""
    return (trace_cells(framed.filter(F.col("kind") == kind), rules)
            .select(*COORDS, "flow_no", "qualifier", "value"))


def epoch_times(framed: DataFrame) -> DataFrame:
    """The request time of readable app requests, as text and as a minute."""
    items = with_parsed(framed.filter((F.col("kind") == "app_request") & F.col("reason").isNull()))
    ts = F.col("_req.timestamp")
    return items.select(*COORDS, epoch_millis_text(ts, DATE_TIME_PATTERN).alias("date_time"),
                        epoch_millis_text(ts, MINUTE_PATTERN).alias("minute"))


def _named_values(items: DataFrame, arr: Column) -> DataFrame:
    """One row per (record, name) of the entry array `arr` of every item.

    The exploded array is an expression, not a plain column: Spark puts a size
    test on a plain column before the explode, which would build the array, with
    every parse behind it, again for each of its entries.
    """
    return (with_last_wins(items, arr, "_entries")
            .select(*COORDS, F.explode(positioned(F.col("_entries"))).alias("e"))
            .select(*COORDS, F.col("e.q").alias("name"), F.col("e.v").alias("value")))


def drop_keys(framed: DataFrame) -> DataFrame:
    """Keys of each app response's `response` object but the blob, one level deep.

    JSON nulls give a null value; values are text as in cells.
    """
    items = with_parsed(framed.filter((F.col("kind") == "app_response") & F.col("reason").isNull()))
    kept = F.filter(entries(F.col("_rsp.response")), lambda e: ~e["q"].isin(*RESPONSE_DROPPED))
    return _named_values(items, kept)


def lift_keys(framed: DataFrame) -> DataFrame:
    """An app response's `response` with its profile objects replaced by their keys."""
    items = with_parsed(framed.filter((F.col("kind") == "app_response") & F.col("reason").isNull()))
    return _named_values(items, prefixed(without_nulls(response_lift_entries()), "rep."))


def request_fields(framed: DataFrame, qualifiers: list[str], rules: TraceRules = DEFAULT_RULES,
                   kinds: tuple[str, ...] = ("app_request",)) -> DataFrame:
    """One row per readable item of `kinds`: its coordinates, time, kind, flow and line, and the value of each cell named.

    The columns are named like the qualifiers without their prefix.
    """
    readable = framed.filter(F.col("kind").isin(*kinds) & F.col("reason").isNull())
    cells = with_last_wins(with_parsed(readable), kind_entries(rules), "_entries")
    value = lambda q: F.get(F.filter("_entries", lambda e: e["q"] == q), 0)["v"]
    found = F.struct(*[value(q).alias(q.split(".", 1)[1]) for q in qualifiers])
    # A generator keeps filters on the found values from repeating the whole parse.
    return cells.select(*COORDS, "timestamp", "kind", "flow_no", "value", F.inline(F.array(found)))
