"""Document collections as versioned tables.

A collection is a DataFrame with a text `_id` and typed fields. Every
mutation takes the current collection and a DataFrame of changes and returns
the next version, which the caller writes to a new location: a path being read
is never overwritten. Changes are joined to documents on `_id`; reductions of
several changes per document are aggregations, never per-document loops, so a
document that receives a large share of all changes is combined partially
before any shuffle.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json import STRICT_JSON, TEXT_MAP

ID = "_id"


@dataclass(frozen=True)
class FieldSpec:
    """One collection field: its column, Spark type and index kind."""

    path: str
    column: str
    type: str
    kind: str = "keyword"  # integer, text (analysed), keyword (exact), array or object member


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def mapping_schema(fields: list[FieldSpec]) -> T.StructType:
    """The collection schema, with each field's kind kept as column metadata."""
    out = [T.StructField(ID, T.StringType(), False)]
    for f in fields:
        out.append(T.StructField(f.column, _TYPES[f.type], True, metadata={"kind": f.kind, "path": f.path}))
    return T.StructType(out)


def conform(df: DataFrame, fields: list[FieldSpec]) -> DataFrame:
    """Keeps `_id` and the mapped fields, cast to their types; missing ones are typed nulls."""
    cols = [F.col(ID).cast("string").alias(ID)]
    for f in fields:
        if f.column in df.columns:
            cols.append(F.col(f.column).try_cast(f.type).alias(f.column))
        else:
            cols.append(F.lit(None).cast(f.type).alias(f.column))
    return df.select(*cols)


def exists(spark: SparkSession, path: str) -> bool:
    """True when a collection version has been committed at `path`."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS")))


def doc_create(spark: SparkSession, path: str, fields: list[FieldSpec]) -> DataFrame:
    """Creates an empty collection with its fields unless one exists; returns it."""
    if not exists(spark, path):
        spark.createDataFrame([], mapping_schema(fields)).write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


def latest_by(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The row with the largest `order` per `key`, as an aggregation (no window)."""
    others = [c for c in df.columns if c != key]
    agg = F.max_by(F.struct(*others), F.struct(*order)).alias("_row")
    return df.groupBy(key).agg(agg).select(key, "_row.*")


def doc_upsert(coll: DataFrame, docs: DataFrame) -> DataFrame:
    """Stores whole bodies under their ids: replaces earlier bodies, inserts new ids.

    `docs` holds at most one row per `_id` and the collection's columns.
    """
    cols = coll.columns
    return coll.join(docs.select(ID), ID, "left_anti").unionByName(docs.select(*cols))


def doc_bulk_keyed(coll: DataFrame, rows: DataFrame, fields: list[FieldSpec], order: list[str],
                   observation: Observation | None = None) -> DataFrame:
    """Loads rows under their own `_id`; rows without one are rejected.

    Rows sharing an id replace one another in `order`. Counts of loaded and
    rejected rows are gathered by `observation` when the result is written.
    """
    if observation is not None:
        rows = rows.observe(observation, F.count(F.col(ID)).alias("loaded"),
                            F.count_if(F.col(ID).isNull()).alias("rejected"))
    valid = rows.filter(F.col(ID).isNotNull())
    latest = latest_by(valid.select(ID, *[f.column for f in fields if f.column in valid.columns], *order),
                       ID, order)
    return doc_upsert(coll, conform(latest, fields))


def doc_append(coll: DataFrame, rows: DataFrame, fields: list[FieldSpec], load_id: str = "") -> DataFrame:
    """Appends every row as its own document under a generated id.

    The id is a hash of `load_id`, the row's columns and its number among equal
    rows. Equal rows are interchangeable, so the ids are distinct and do not
    depend on how the input is split into files or on the session's time zone.
    """
    columns = rows.columns
    exact = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
             for f in rows.schema]
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    each = counted.select(*columns, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))).alias("_nth"))
    gen = F.sha2(F.to_json(F.struct(F.lit(load_id).alias("load"), F.col("_nth").alias("nth"), F.struct(*exact).alias("row"))), 256)
    return coll.unionByName(conform(each.withColumn(ID, gen).drop("_nth"), fields))


def doc_bulk_numbered(coll: DataFrame, rows: DataFrame, fields: list[FieldSpec], order: list[str],
                      positions) -> DataFrame:
    """Numbers rows 1..n in `order` and stores row n under `_id` n.

    `positions(df, order, name)` numbers rows without a global window. A rerun
    writes the same ids with the same bodies.
    """
    numbered = positions(rows, order, "_n").withColumn(ID, F.col("_n").cast("string"))
    return doc_upsert(coll, conform(numbered, fields))


def doc_get(coll: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents whose `_id` is among `ids`, and the ids that matched none."""
    wanted = ids.select(F.col(ID)).filter(F.col(ID).isNotNull()).distinct()
    return coll.join(wanted, ID, "left_semi"), wanted.join(coll.select(ID), ID, "left_anti")


def doc_delete_ids(coll: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The collection without the listed ids, and the ids that matched nothing."""
    wanted = ids.select(F.col(ID)).filter(F.col(ID).isNotNull()).distinct()
    return coll.join(wanted, ID, "left_anti"), wanted.join(coll.select(ID), ID, "left_anti")


def doc_set_fields(coll: DataFrame, ids: DataFrame, values: dict[str, Column | None]) -> tuple[DataFrame, DataFrame]:
    """Sets or removes named fields of the documents with the given ids, and returns the ids that matched none.

    None removes a field. A field that the collection lacks is added, null for all other documents.
    """
    wanted = ids.select(ID).filter(F.col(ID).isNotNull()).distinct()
    found = coll.join(wanted.withColumn("_given", F.lit(True)), ID, "left")
    now = lambda name: F.col(name) if name in coll.columns else F.lit(None)
    new = {name: F.when(F.col("_given"), F.lit(None) if value is None else value).otherwise(now(name))
           for name, value in values.items()}
    return found.withColumns(new).drop("_given"), wanted.join(coll.select(ID), ID, "left_anti")


def collection_delta(old: DataFrame, new: DataFrame) -> DataFrame:
    """The documents whose index differs between two versions of a collection, by `_id`.

    `action` is index, with the whole new body, or delete, with null fields. Fields
    compare exactly, null equal to null.
    """
    fields = F.struct(*[c for c in new.columns if c != ID])
    both = old.select(ID, fields.alias("_old")).join(new.select(ID, fields.alias("_new")), ID, "full_outer")
    action = F.when(F.col("_new").isNull(), "delete").otherwise("index")
    return both.filter(~F.col("_old").eqNullSafe(F.col("_new"))).select(ID, action.alias("action"), "_new.*")


def doc_delete_where(coll: DataFrame, predicate: Column) -> DataFrame:
    """Deletes documents for which `predicate` is true; null counts as not true."""
    return coll.filter(~F.coalesce(predicate, F.lit(False)))


def doc_truncate(coll: DataFrame) -> DataFrame:
    """The empty next version of a collection, with all its fields."""
    return coll.limit(0)


# ---------------------------------------------------------------------------
# Change feeds: index, update, set, unset and delete, applied in order.

CHANGE_ORDER = ["changed_at", "change_id"]
RESETS = ("index", "delete")


def _field_events(changes: DataFrame, fields: list[FieldSpec],
                  index_paths: tuple[str, ...] | None = None) -> DataFrame:
    """One row per (change, field) a change touches, with the new value as text.

    index touches every field: those in `index_paths` (all when None) take the
    body's value, absent or not, and the others become null; update touches the
    fields its body supplies, merging objects member by member; set touches its
    path with body.value; unset touches its path with null.
    """
    body = F.from_json(F.col("body"), TEXT_MAP, STRICT_JSON)
    events = []
    for f in fields:
        parts = f.path.split(".")
        if len(parts) == 1:
            supplied = F.map_contains_key(body, F.lit(parts[0]))
            value = F.try_element_at(body, F.lit(parts[0]))
        else:
            parent = F.try_element_at(body, F.lit(parts[0]))
            child = F.from_json(parent, TEXT_MAP, STRICT_JSON)
            parent_null = F.map_contains_key(body, F.lit(parts[0])) & parent.isNull()
            supplied = F.coalesce(F.map_contains_key(child, F.lit(parts[1])), F.lit(False)) | parent_null
            value = F.try_element_at(child, F.lit(parts[1]))
        op = F.col("op")
        touched = (F.when(op == "index", F.lit(True))
                   .when(op == "update", F.coalesce(supplied, F.lit(False)))
                   .when(op.isin("set", "unset"), F.col("path") == F.lit(f.path))
                   .otherwise(F.lit(False)))
        from_index = value if index_paths is None or f.path in index_paths else F.lit(None).cast("string")
        new = (F.when(op == "index", from_index)
               .when(op == "update", value)
               .when(op == "set", F.get_json_object(F.col("body"), "$.value"))
               .otherwise(F.lit(None).cast("string")))
        events.append(F.when(touched, F.struct(F.lit(f.column).alias("field"), new.alias("value"))))
    return (changes.select(F.col("doc_id").alias(ID), "op", *CHANGE_ORDER,
                           F.explode(F.array_compact(F.array(*events))).alias("e"))
            .select(ID, "op", *CHANGE_ORDER, "e.field", "e.value"))


def _decode(value: Column, f: FieldSpec) -> Column:
    if f.type.startswith("array"):
        return F.from_json(value, f.type, STRICT_JSON)
    return value.try_cast(f.type)


def apply_changes(coll: DataFrame, changes: DataFrame, fields: list[FieldSpec],
                  insert: bool = True, index_paths: tuple[str, ...] | None = None) -> DataFrame:
    """Replays a change feed on a collection and returns the next version.

    Per document, the last index or delete resets it: index sets every field
    from its body (inserting unknown ids when `insert`), delete removes the
    document. Later update, set and unset changes touch single fields, the
    latest per field winning; they act only on a present document. An index
    body supplies only the fields in `index_paths` (all fields when None).
    """
    feed = changes.filter(F.col("doc_id").isNotNull())
    order = F.struct(*CHANGE_ORDER)
    resets = (feed.groupBy(F.col("doc_id").alias(ID))
              .agg(F.max_by(F.col("op"), F.when(F.col("op").isin(*RESETS), order)).alias("_reset_op"),
                   F.max(F.when(F.col("op").isin(*RESETS), order)).alias("_reset_at")))
    events = _field_events(feed, fields, index_paths)
    if not insert:
        events = events.filter(F.col("op") != "index")
    live = (events.join(resets, ID, "left")
            .filter(F.col("_reset_at").isNull() | (F.struct(*CHANGE_ORDER) >= F.col("_reset_at"))))
    per_doc = live.groupBy(ID).agg(*[
        F.max_by(F.struct(F.col("value").alias("v")), F.when(F.col("field") == f.column, order)).alias(f"_t_{f.column}")
        for f in fields])
    state = per_doc.join(resets, ID, "full_outer")
    base = coll.select(ID, *[F.col(f.column).alias(f"_b_{f.column}") for f in fields])
    reset_op = F.col("_reset_op")
    # Documents of the collection: a left join, which adaptive execution can run
    # as a broadcast of the change state when the feed is small, so the
    # collection is not shuffled; delete as the last reset removes one.
    existing = (base.join(state, ID, "left")
                .filter(reset_op.isNull() | (reset_op != F.lit("delete"))))
    # Ids the collection lacks: present only when indexed last.
    inserted = (state.join(base.select(ID), ID, "left_anti")
                .filter(F.lit(insert) & (reset_op == F.lit("index"))))
    for f in fields:
        inserted = inserted.withColumn(f"_b_{f.column}", F.lit(None).cast(f.type))

    def shape(df: DataFrame) -> DataFrame:
        cols = [F.col(ID)]
        for f in fields:
            touched = F.col(f"_t_{f.column}")
            from_base = F.when(reset_op == "index", F.lit(None).cast(f.type)).otherwise(F.col(f"_b_{f.column}"))
            cols.append(F.when(touched.isNotNull(), _decode(touched["v"], f)).otherwise(from_base).alias(f.column))
        return df.select(*cols)

    return shape(existing).unionByName(shape(inserted))


def unmatched_ids(coll: DataFrame, changes: DataFrame) -> DataFrame:
    """Change ids that name no document of the collection."""
    ids = changes.select(F.col("doc_id").alias(ID)).filter(F.col(ID).isNotNull()).distinct()
    return ids.join(coll.select(ID), ID, "left_anti")
