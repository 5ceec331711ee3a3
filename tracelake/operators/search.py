"""Text search over collections: analysis, term and match filters, BM25 ranking.

Documents and queries share one analyser (`functions.text.tokenize`). Ranking
counts the query terms inside each document's row; only their document
frequencies are gathered, as one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import tokenize

K1 = 1.2
B = 0.75
ID = "_id"


def doc_tokenize(coll: DataFrame, field: str) -> DataFrame:
    """Each document's tokens of `field`, in text order, repeats kept."""
    return coll.select(ID, tokenize(F.col(field)).alias("tokens"))


def analyse(spark: SparkSession, text: str) -> list[str]:
    """The distinct tokens of a query text, in first-seen order, by the document rule."""
    row = spark.range(1).select(tokenize(F.lit(text)).alias("t")).first()
    seen: list[str] = []
    for t in row.t:
        if t not in seen:
            seen.append(t)
    return seen


def doc_term(coll: DataFrame, field: str, term: str) -> DataFrame:
    """Documents whose analysed `field` holds `term` exactly; the term is not analysed."""
    return coll.filter(F.array_contains(tokenize(F.col(field)), F.lit(term)))


def doc_match(coll: DataFrame, field: str, terms: list[str] | None = None, value=None) -> DataFrame:
    """Match query: on text, documents sharing a token with the analysed query
    terms; on a numeric field, documents equal to `value`."""
    from pyspark.sql.types import NumericType
    if isinstance(coll.schema[field].dataType, NumericType):
        return coll.filter(F.col(field) == F.lit(value))
    terms = terms or []
    query = F.array(*[F.lit(t) for t in terms]) if terms else F.array().cast("array<string>")
    return coll.filter(F.arrays_overlap(tokenize(F.col(field)), query))


def doc_range(coll: DataFrame, field: str, gt=None, lt=None) -> DataFrame:
    """Documents with `field` strictly between the given bounds; nulls never match."""
    cond = F.col(field).isNotNull()
    if gt is not None:
        cond = cond & (F.col(field) > F.lit(gt))
    if lt is not None:
        cond = cond & (F.col(field) < F.lit(lt))
    return coll.filter(cond)


def bm25_scores(coll: DataFrame, field: str, terms: list[str], keep: list[str] | None = None,
                k1: float = K1, b: float = B, where: Column | None = None) -> DataFrame:
    """BM25 score of every document holding at least one query term.

    idf(t) = ln(1 + (N - n + 0.5) / (n + 0.5)); N, avgdl over all documents,
    null text counting 0 tokens. Returns `_id`, `score` and the `keep` columns.
    `where` selects documents without changing these statistics. Terms are counted
    within each row, so nothing but one row of statistics is shuffled.
    """
    terms = list(dict.fromkeys(terms))
    tokens = coll.withColumn("_tok", tokenize(F.col(field)))
    uses = lambda t: F.size(F.filter("_tok", lambda token: token == F.lit(t)))
    sized = tokens.withColumn("_dl", F.size("_tok")).withColumn("_tf", F.array(*map(uses, terms)).cast("array<int>"))
    stats = sized.agg(F.count(F.lit(1)), F.avg("_dl"), *[F.count_if(F.get("_tf", F.lit(i)) > 0) for i in range(len(terms))]).first()
    n_docs, avgdl, with_term = stats[0], stats[1] or 1.0, stats[2:]
    norm = F.lit(1 - b) + F.lit(b) * F.col("_dl") / F.lit(avgdl)
    score = F.lit(0.0)
    for i, n in enumerate(with_term):
        tf = F.get("_tf", F.lit(i))
        score = score + F.lit(math.log(1 + (n_docs - n + 0.5) / (n + 0.5))) * tf * F.lit(k1 + 1) / (tf + F.lit(k1) * norm)
    hits = sized.filter(F.exists("_tf", lambda tf: tf > 0))
    return (hits if where is None else hits.filter(where)).select(ID, *(keep or []), score.alias("score"))


def top_hits(scored: DataFrame, size: int, order: list[Column]) -> DataFrame:
    """The `size` best hits with rank 1..size: a top-k, then a window over those rows only."""
    best = scored.orderBy(*order).limit(size)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def doc_search(coll: DataFrame, field: str, terms: list[str], size: int = 10, where: Column | None = None) -> DataFrame:
    """The `size` most relevant documents by BM25, of those that meet `where`; ties by ascending `_id`."""
    scored = bm25_scores(coll, field, terms, where=where)
    return top_hits(scored, size, [F.col("score").desc(), F.col(ID).asc()]).select(ID, "score", "rank")


def doc_search_all(collections: dict[str, DataFrame], field: str, terms: list[str], size: int = 10,
                   keep: list[str] | None = None, tie_break: list[str] | None = None) -> DataFrame:
    """Scores each collection on its own statistics and returns the best hits of all.

    Ties go by collection name, then the `tie_break` columns (nulls first).
    """
    keep = keep or []
    scored = None
    for name, coll in collections.items():
        cols = {c: (F.col(c) if c in coll.columns else F.lit(None).cast("string")) for c in keep}
        selected = [ID, *[v.alias(k) for k, v in cols.items()]] + ([] if field in keep else [field])
        one = bm25_scores(coll.select(*selected), field, terms, keep=keep).withColumn("_index", F.lit(name))
        scored = one if scored is None else scored.unionByName(one)
    order = [F.col("score").desc(), F.col("_index").asc()] + [F.col(c).asc_nulls_first() for c in (tie_break or [])]
    return scored.orderBy(*order).limit(size)
