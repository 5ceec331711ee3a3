"""JSON column functions built on Spark's JSON reader.

Spark's `from_json` stops after the first complete JSON value and ignores what
follows, and by default it also accepts single quotes and NaN. Trace payloads
must be exactly one JSON object, so `is_json_object` adds the missing checks
without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reader options that make Spark's JSON parser follow the JSON grammar.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
}

TEXT_MAP = "map<string,string>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(text: Column | str) -> Column:
    """True when `text` is exactly one JSON object, surrounding white space aside.

    The text is parsed inside an array that ends with a hash of the text, which
    the text itself cannot hold: anything after the object either breaks the
    array or changes its length or its last element.
    """
    t = _col(text)
    seal = F.md5(t)
    wrapped = F.from_json(F.concat(F.lit("["), t, F.lit(',"'), seal, F.lit('"]')), "array<string>", STRICT_JSON)
    return F.coalesce(
        t.rlike(r"^[ \t\n\r]*\{")
        & (F.size(wrapped) == 2)
        & (F.element_at(wrapped, 2) == seal),
        F.lit(False),
    )


def text_map(text: Column | str) -> Column:
    """The members of a JSON object as an ordered string map.

    Strings come unescaped, other values as compact JSON text, JSON null as null.
    Repeated names are all kept, in text order.
    """
    return F.from_json(_col(text), TEXT_MAP, STRICT_JSON)


def parse_struct(text: Column | str, schema: str) -> Column:
    """Parses named members with a declared schema.

    A member whose JSON kind does not fit its declared type reads as null while
    its siblings are kept, so a `map` field is non-null only for a JSON object.
    """
    return F.from_json(_col(text), schema, STRICT_JSON)


def entries(m: Column) -> Column:
    """Map entries as an array of (q, v) structs, empty for a null map."""
    return F.coalesce(
        F.transform(F.map_entries(m), lambda e: F.struct(e["key"].alias("q"), e["value"].alias("v"))),
        F.array().cast("array<struct<q:string,v:string>>"),
    )


def entry(q: Column | str, v: Column) -> Column:
    """A one-element entry array."""
    qc = F.lit(q) if isinstance(q, str) else q
    return F.array(F.struct(qc.cast("string").alias("q"), v.cast("string").alias("v")))


def prefixed(arr: Column, prefix: str) -> Column:
    """Prefixes every entry name."""
    return F.transform(arr, lambda e: F.struct(F.concat(F.lit(prefix), e["q"]).alias("q"), e["v"].alias("v")))


def without_nulls(arr: Column) -> Column:
    """Drops entries whose value is null (a JSON null emits nothing)."""
    return F.filter(arr, lambda e: e["v"].isNotNull())


def last_wins(arr: Column) -> Column:
    """Keeps only the last entry of every name, at that entry's position.

    `arr` is read inside a lambda, where Spark does not share common
    subexpressions: pass a column reference (see `with_last_wins`), not an
    expression that parses JSON, or the parse repeats for every entry.
    """
    names = F.transform(arr, lambda e: e["q"])
    n = F.size(arr)
    return F.filter(arr, lambda e, i: (i + 1) == (n - F.array_position(F.reverse(names), e["q"]) + 1))


def with_last_wins(df: DataFrame, entries_expr: Column, name: str) -> DataFrame:
    """Adds column `name`: `entries_expr` computed once, then de-duplicated by `last_wins`."""
    tmp = f"_{name}_all"
    return df.withColumn(tmp, entries_expr).withColumn(name, last_wins(F.col(tmp))).drop(tmp)


def positioned(arr: Column) -> Column:
    """Adds the 0-based position of each entry as field `pos`."""
    return F.transform(arr, lambda e, i: F.struct(e["q"].alias("q"), e["v"].alias("v"), i.alias("pos")))
