"""Flows: one sparse row per flow number, assembled from its latest cells, and
the search operators over them.

Merging runs as two aggregations. The first keeps the latest write of each
(flow, family, qualifier) with `max_by`, which aggregates partially before its
shuffle, so a flow number that carries a large share of all lines (such as a
placeholder flow) reaches the reducer as one row per map task and qualifier.
The second groups the already merged cells by flow; its groups are bounded by
the number of distinct qualifiers of a flow, not by its number of lines.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import utc_text

CELL_KEY = ["flow_no", "family", "qualifier"]
WRITE_ORDER = ["timestamp", "topic", "partition", "offset", "rank", "pos"]
SEARCH_COLUMNS = {"connector": "req.connector", "uuid": "req.uuid", "mobile": "req.mobile",
                  "date_time": "req.dateTime"}
FLOW_COLUMNS = ["flow_no", "connector", "uuid", "mobile", "date_time", "app", "partner"]
LOOKBACK_MINUTES = 5
# Flows of which one task answers searches. The answers repeat each flow number, and
# Parquet stores repeated texts briefly while a file holds no more of them than this.
SEARCHED_PER_TASK = 20_000
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
# Partition column of stored flows: yyyyMMdd of the date that date_time starts
# with, OTHER_DAY when it starts with none or is null.
REQUEST_DAY = "request_day"
OTHER_DAY = 0


def write_order() -> Column:
    """The total write order of cells: record time, coordinates, kind rank, position."""
    return F.struct(*WRITE_ORDER)


def latest_cells(cells: DataFrame) -> DataFrame:
    """The last write of every (flow_no, family, qualifier).

    Independent of input order and of repeated records: copies of a record are
    equal in value and in write order.
    """
    return (cells.groupBy(*CELL_KEY)
            .agg(F.max_by("value", write_order()).alias("value")))


def _family_map(family: str) -> Column:
    e = F.when(F.col("family") == family, F.struct(F.col("qualifier").alias("k"), F.col("value").alias("v")))
    return F.map_from_entries(F.array_sort(F.collect_list(e)))


def assemble_flows(latest: DataFrame) -> DataFrame:
    """One row per flow from its latest cells; missing stages give empty maps."""
    grouped = latest.groupBy("flow_no").agg(_family_map("app").alias("app"),
                                             _family_map("partner").alias("partner"))
    return _with_searched(grouped)


def flows_of_arrays(latest: DataFrame, cells: str) -> DataFrame:
    """The same from rows that hold all latest cells of a flow in the array column `cells`."""
    def family_map(family: str) -> Column:
        own = F.filter(cells, lambda c: c["family"] == family)
        return F.map_from_entries(F.array_sort(F.transform(own, lambda c: F.struct(c["qualifier"].alias("k"), c["value"].alias("v")))))
    return _with_searched(latest.select("flow_no", family_map("app").alias("app"), family_map("partner").alias("partner")))


def _with_searched(flows: DataFrame) -> DataFrame:
    return flows.select(
        "flow_no",
        *[F.try_element_at("app", F.lit(q)).alias(c) for c, q in SEARCH_COLUMNS.items()],
        "app", "partner")


_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _day_of(text: Column) -> Column:
    """The calendar day a time text starts with, or null when it starts with none."""
    prefix = F.substring(text, 1, 10)
    day = F.try_to_date(prefix, "yyyy-MM-dd")
    return F.when(text.rlike(_DATE_PREFIX) & (F.date_format(day, "yyyy-MM-dd") == prefix), day)


def _day_number(text: Column) -> Column:
    """yyyyMMdd of the valid date a text starts with, else null."""
    return F.date_format(_day_of(text), "yyyyMMdd").cast("int")


def with_request_day(flows: DataFrame) -> DataFrame:
    """Adds the `request_day` partition column."""
    return flows.withColumn(REQUEST_DAY, F.coalesce(_day_number(F.col("date_time")), F.lit(OTHER_DAY)))


def _day_bound(text: str | None) -> int | None:
    """yyyyMMdd of the date a bound starts with, when it starts with one."""
    import datetime as _dt
    if not text or not re.match(_DATE_PREFIX, text):
        return None
    try:
        return int(_dt.date.fromisoformat(text[:10]).strftime("%Y%m%d"))
    except ValueError:
        return None


def _prune_days(flows: DataFrame, lower: str | None, upper: str | None) -> DataFrame:
    """Partition filter implied by text bounds on date_time, for stored flows.

    A text at or above a bound has a 10-character prefix at or above the
    bound's prefix, so days outside the bounds' days cannot match; flows whose
    date_time does not start with a date sit in OTHER_DAY, always kept.
    """
    if REQUEST_DAY not in flows.columns:
        return flows
    lo, hi = _day_bound(lower), _day_bound(upper)
    cond = None
    if lo is not None:
        cond = F.col(REQUEST_DAY) >= F.lit(lo)
    if hi is not None:
        c = F.col(REQUEST_DAY) <= F.lit(hi)
        cond = c if cond is None else cond & c
    if cond is None:
        return flows
    return flows.filter(cond | (F.col(REQUEST_DAY) == F.lit(OTHER_DAY)))


def flow_filter_equal(flows: DataFrame, connector: str | None = None, uuid: str | None = None,
                      mobile: str | None = None) -> DataFrame:
    """ANDs exact matches of the supplied parameters; null or empty ones are ignored.

    A flow lacking a tested column fails that test. The filters are on plain
    columns, so they reach a Parquet scan of stored flows.
    """
    out = flows
    for name, value in (("connector", connector), ("uuid", uuid), ("mobile", mobile)):
        if value:
            out = out.filter(F.col(name) == F.lit(value))
    return out


def flow_filter_time(flows: DataFrame, min_date: str | None, max_date: str | None = None) -> DataFrame:
    """Keeps flows whose date_time text lies between the bounds, both inclusive.

    Text comparison: a bare-date upper bound excludes that whole day.
    """
    out = _prune_days(flows, min_date, max_date).filter(F.col("date_time").isNotNull())
    if min_date is not None:
        out = out.filter(F.col("date_time") >= F.lit(min_date))
    if max_date:
        out = out.filter(F.col("date_time") <= F.lit(max_date))
    return out


def lookback_bound(now: Column, minutes: int = LOOKBACK_MINUTES) -> Column:
    """`now` minus the lookback, as UTC text without a fraction."""
    return utc_text(now - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes)), TIME_PATTERN)


def flow_filter_recent(flows: DataFrame, now: str, max_date: str | None = None,
                       minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """With no lower bound, keeps flows from the `minutes` before `now` (UTC).

    The lower bound applies even when an upper bound is given.
    """
    import datetime as _dt
    now_dt = _dt.datetime.fromisoformat(now)
    lower = (now_dt - _dt.timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")
    out = _prune_days(flows, lower, max_date)
    out = out.filter(F.col("date_time").isNotNull() & (F.col("date_time") >= F.lit(lower)))
    if max_date:
        out = out.filter(F.col("date_time") <= F.lit(max_date))
    return out


def flow_split_maps(flows: DataFrame) -> DataFrame:
    """args: app `req.` cells without the prefix; resp: every other cell.

    In resp the partner value wins when an app and a partner qualifier are equal.
    """
    app = F.col("app")
    partner = F.coalesce(F.col("partner"), F.create_map().cast("map<string,string>"))
    args = F.transform_keys(F.map_filter(app, lambda k, v: k.startswith("req.")), lambda k, v: F.substring(k, 5, 1 << 30))
    app_rest = F.map_filter(app, lambda k, v: ~k.startswith("req.") & ~F.map_contains_key(partner, k))
    resp = F.map_concat(app_rest, partner)
    return flows.select("flow_no", args.alias("args"), resp.alias("resp"))


def flow_order(flows: DataFrame) -> DataFrame:
    """Position of each flow when sorted by flow_no in binary order.

    A range-partitioned sort plus per-partition counts, with no single-partition
    window: positions are the partition offset plus the row number inside it.
    """
    return dense_positions(flows.select("flow_no"), ["flow_no"], "pos")


def dense_positions(df: DataFrame, order_by: list[str], name: str) -> DataFrame:
    """Numbers rows 1..n in the total order `order_by`, without a global window.

    Rows are range-partitioned and sorted once, numbered where they lie, and
    shifted by the sizes of the partitions before them. Range bounds come from
    sampling, so the numbered rows are checkpointed (to the session's checkpoint
    folder) before being read twice. Only one count per partition is broadcast.
    """
    from pyspark.sql import Window

    from ..session import shared_dir
    spark = df.sparkSession
    shared_dir(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Such an id holds the partition above bit 33 and the row's place in it below.
    placed = (df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_id_in_order", F.monotonically_increasing_id()).checkpoint(eager=True))
    part, row = F.shiftright("_id_in_order", 33), F.col("_id_in_order").bitwiseAND(F.lit((1 << 33) - 1))
    placed = placed.withColumns({"_part": part, "_row": row})
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a global window over it is small.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_start") + F.col("_row") + 1).cast("bigint"))
            .drop("_part", "_row", "_start", "_id_in_order"))


def trace_search(flows: DataFrame, connector: str | None = None, uuid: str | None = None,
                 mobile: str | None = None, min_date: str | None = None, max_date: str | None = None,
                 now: str | None = None) -> DataFrame:
    """The whole trace search: equality and time filters, split maps, flow order.

    With no `min_date`, the lower bound is `now` minus the lookback. No row limit.
    """
    selected = flow_filter_equal(flows, connector, uuid, mobile)
    if min_date:
        selected = flow_filter_time(selected, min_date, max_date)
    else:
        if now is None:
            raise ValueError("a search without min_date needs now")
        selected = flow_filter_recent(selected, now, max_date)
    return flow_split_maps(selected).orderBy("flow_no")


def result_to_json(results: DataFrame) -> DataFrame:
    """Each result as one JSON object with flow_no, args and resp."""
    return results.select("flow_no", F.to_json(F.struct("flow_no", "args", "resp")).alias("json"))


def stage_coverage(flows: DataFrame) -> DataFrame:
    """Flows per combination of the four trace stages present."""
    def has(m: str, prefix: str) -> Column:
        return F.exists(F.map_keys(F.col(m)), lambda k: k.startswith(prefix))
    return (flows.select(has("app", "req.").alias("has_app_request"),
                         has("app", "rep.").alias("has_app_response"),
                         has("partner", "req.").alias("has_partner_request"),
                         has("partner", "rep.").alias("has_partner_response"))
            .groupBy("has_app_request", "has_app_response", "has_partner_request", "has_partner_response")
            .agg(F.count(F.lit(1)).alias("flows")))


def connector_outcomes(flows: DataFrame) -> DataFrame:
    """Flows per (connector, app return code); nulls form their own groups."""
    return (flows.select("connector", F.try_element_at("app", F.lit("rep.returnCode")).alias("return_code"))
            .groupBy("connector", "return_code").agg(F.count(F.lit(1)).alias("flows")))


def search_batch(flows: DataFrame, queries: DataFrame, minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Answers many stored searches at once: (query_id, flow_no) for every match.

    A search can test connector, uuid and mobile for equality and always bounds
    date_time from below (min_date, or asked_at minus the lookback) and
    optionally from above, comparing text. Instead of testing every pair, each
    search is joined on its most selective supplied parameter and on the
    calendar days its time range spans; flows whose date_time does not start
    with a date are joined on the parameter alone. The exact predicate is then
    applied to the candidate pairs. Flows are searched in order of connector and
    time: neighbours then have nearly the same answers, which take little space.
    """
    def supplied(c: str) -> Column:
        return F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c))

    q = queries.select(
        "query_id",
        supplied("connector").alias("q_connector"), supplied("uuid").alias("q_uuid"),
        supplied("mobile").alias("q_mobile"),
        F.coalesce(supplied("min_date"), lookback_bound(F.col("asked_at"), minutes)).alias("q_lower"),
        supplied("max_date").alias("q_upper"))
    q = q.withColumn("kind", F.when(F.col("q_uuid").isNotNull(), F.lit("uuid"))
                     .when(F.col("q_mobile").isNotNull(), F.lit("mobile"))
                     .when(F.col("q_connector").isNotNull(), F.lit("connector"))
                     .otherwise(F.lit("none")))
    q = q.withColumn("key", F.coalesce("q_uuid", "q_mobile", "q_connector", F.lit("")))

    f = flows.filter(F.col("date_time").isNotNull()).select(
        "flow_no", "connector", "uuid", "mobile", "date_time", _day_of(F.col("date_time")).alias("day"))
    span = f.agg(F.min("day").alias("lo"), F.max("day").alias("hi"), F.count("*").alias("flows")).first()
    near = ["connector", "date_time", "flow_no"]
    f = f.repartitionByRange(span.flows // SEARCHED_PER_TASK + 1, *near).sortWithinPartitions(*near)
    # Each flow once per way a search can key on it.
    keyed = f.select("*", F.explode(F.array_compact(F.array(
        F.when(F.col("uuid").isNotNull(), F.struct(F.lit("uuid").alias("kind"), F.col("uuid").alias("key"))),
        F.when(F.col("mobile").isNotNull(), F.struct(F.lit("mobile").alias("kind"), F.col("mobile").alias("key"))),
        F.when(F.col("connector").isNotNull(),
               F.struct(F.lit("connector").alias("kind"), F.col("connector").alias("key"))),
        F.struct(F.lit("none").alias("kind"), F.lit("").alias("key"))))).alias("k"))
    keyed = keyed.select("flow_no", "connector", "uuid", "mobile", "date_time", "day",
                         F.col("k.kind").alias("kind"), F.col("k.key").alias("key"))
    # At most four values: keep only the ways some search keys on.
    used = [r.kind for r in q.select("kind").distinct().collect()]
    keyed = keyed.filter(F.col("kind").isin(*used))

    lo_all = F.lit(span.lo) if span.lo is not None else F.lit(None).cast("date")
    hi_all = F.lit(span.hi) if span.hi is not None else F.lit(None).cast("date")
    # Clipped to the days that have flows, however wide the search.
    start = F.greatest(_day_of(F.col("q_lower")), lo_all)
    stop = F.least(_day_of(F.col("q_upper")), hi_all)
    days = F.when(start.isNotNull() & stop.isNotNull() & (start <= stop), F.sequence(start, stop))
    q_days = q.select("*", F.explode(F.coalesce(days, F.array().cast("array<date>"))).alias("day"))

    regular = keyed.filter(F.col("day").isNotNull()).join(q_days, ["kind", "key", "day"])
    irregular = keyed.filter(F.col("day").isNull()).drop("day").join(q, ["kind", "key"])
    cols = ["query_id", "flow_no", "connector", "uuid", "mobile", "date_time",
            "q_connector", "q_uuid", "q_mobile", "q_lower", "q_upper"]
    pairs = regular.select(*cols).unionByName(irregular.select(*cols))

    def eq(c: str) -> Column:
        return F.col(f"q_{c}").isNull() | (F.col(c) == F.col(f"q_{c}"))

    keep = (eq("connector") & eq("uuid") & eq("mobile")
            & (F.col("date_time") >= F.col("q_lower"))
            & (F.col("q_upper").isNull() | (F.col("date_time") <= F.col("q_upper"))))
    return pairs.filter(F.coalesce(keep, F.lit(False))).select("query_id", "flow_no")


def hot_flows(items: DataFrame, size: int = 20) -> DataFrame:
    """The flow numbers with the most readable trace items, and their share of all items.

    `items` are framed items (`flow_no` plus record coordinates and kind);
    replayed copies count once. Shows placeholder or skewed flow numbers before
    they slow the merge. Counts use partial aggregation; the per-flow counts are
    checkpointed to the session's checkpoint folder, so the total and the top-k
    read them without parsing the items twice.
    """
    from ..session import shared_dir
    shared_dir(items.sparkSession)
    distinct_items = items.select("flow_no", "topic", "partition", "offset", "kind").distinct()
    per_flow = distinct_items.groupBy("flow_no").agg(F.count(F.lit(1)).alias("items")).checkpoint(eager=True)
    total = per_flow.agg(F.sum("items").alias("t")).first().t or 0
    top = per_flow.orderBy(F.col("items").desc(), F.col("flow_no")).limit(size)
    return top.select("flow_no", "items", (F.col("items") / F.lit(max(total, 1))).alias("share"))


def connector_latency(flows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per endpoint: flows with a numeric app response cost, and its median, 95th percentile and maximum."""
    cost = F.try_element_at("app", F.lit("rep.cost")).try_cast("double")
    rows = flows.select("connector", cost.alias("cost")).filter(F.col("cost").isNotNull())
    return (rows.groupBy("connector")
            .agg(F.count(F.lit(1)).alias("flows"),
                 F.percentile_approx("cost", 0.5, accuracy).alias("p50_cost"),
                 F.percentile_approx("cost", 0.95, accuracy).alias("p95_cost"),
                 F.max("cost").alias("max_cost")))


def partner_outcomes(flows: DataFrame) -> DataFrame:
    """Flows per partner method and partner response code; nulls form their own groups."""
    return (flows.select(F.try_element_at("partner", F.lit("req.method")).alias("method"),
                         F.try_element_at("partner", F.lit("rep.code")).alias("code"))
            .groupBy("method", "code").agg(F.count(F.lit(1)).alias("flows")))


def flow_latency(items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Time from a flow's first app request record to its first app response record.

    `items` are readable app request and app response items with the request
    payload parsed (`_req`). Per endpoint (the first request's `call`) and UTC
    day of that request: flows whose first response is not earlier than their
    first request, and the median, 95th percentile and maximum in milliseconds.
    Per-flow minimums aggregate partially, so a hot flow number costs one row
    per map task.
    """
    from ..functions.time import utc_date
    is_req = F.col("kind") == "app_request"
    is_rsp = F.col("kind") == "app_response"
    per_flow = items.groupBy("flow_no").agg(
        F.min(F.when(is_req, F.col("timestamp"))).alias("req_ts"),
        F.min(F.when(is_rsp, F.col("timestamp"))).alias("rsp_ts"),
        F.min_by(F.col("_req.call"), F.when(is_req, F.struct("timestamp", "topic", "partition", "offset")))
        .alias("connector"))
    ms = (F.unix_micros("rsp_ts") - F.unix_micros("req_ts")) / F.lit(1000.0)
    timed = (per_flow.filter(F.col("req_ts").isNotNull() & F.col("rsp_ts").isNotNull()
                             & (F.col("rsp_ts") >= F.col("req_ts")))
             .select("connector", utc_date("req_ts").alias("day"), ms.alias("ms")))
    return (timed.groupBy("connector", "day")
            .agg(F.count(F.lit(1)).alias("flows"),
                 F.percentile_approx("ms", 0.5, accuracy).alias("p50_ms"),
                 F.percentile_approx("ms", 0.95, accuracy).alias("p95_ms"),
                 F.max("ms").alias("max_ms")))


def field_catalog(cells: DataFrame) -> DataFrame:
    """Which fields the flows of each connector carry, how often, with how many values and since when.

    A flow counts for the connector it has now; first_at and last_at cover all
    writes of a field, overwritten ones too. Flows are marked once each among
    their own fields, so all flows of a connector are counted without a join.
    """
    fields = cells.groupBy(*CELL_KEY).agg(F.max_by("value", write_order()).alias("value"),
                                          F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"))
    flow = Window.partitionBy("flow_no")
    is_connector = (F.col("family") == "app") & (F.col("qualifier") == SEARCH_COLUMNS["connector"])
    named = fields.select("*", F.max(F.when(is_connector, F.col("value"))).over(flow).alias("connector"),
                          (F.row_number().over(flow.orderBy("family", "qualifier")) == 1).cast("long").alias("marked"))
    counted = named.groupBy("connector", "family", "qualifier").agg(
        F.count("*").alias("flows"), F.count_distinct("value").alias("distinct_values"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("marked").alias("marked"))
    return counted.select("connector", "family", "qualifier", "flows",
                          F.sum("marked").over(Window.partitionBy("connector")).alias("connector_flows"),
                          "distinct_values", "first_at", "last_at")
