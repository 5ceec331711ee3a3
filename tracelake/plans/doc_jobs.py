"""Collection jobs: loads, mutations, change replay and search over the landed tables.

Collections are stored as Parquet versions under the session's shared folder.
Each load or mutation writes a new version and returns it as read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.json import is_json_object
from ..functions.text import strip_emoji as strip
from ..operators import documents as docs
from ..operators import search
from ..operators.documents import FieldSpec
from ..operators.flows import dense_positions
from ..session import read_table, run_dir

# Collection mappings.
ARTICLE_FIELDS = [
    FieldSpec("document_id", "document_id", "bigint", "integer"),
    FieldSpec("title", "title", "string", "text"),
    FieldSpec("content", "content", "string", "text"),
]
ARTICLE_FULL_FIELDS = ARTICLE_FIELDS + [
    FieldSpec("author", "author", "string", "keyword"),
    FieldSpec("tags", "tags", "array<string>", "keyword"),
    FieldSpec("stats.views", "stats_views", "bigint", "integer"),
]
ARTICLE_FLAG_FIELDS = ARTICLE_FULL_FIELDS + [FieldSpec("flag", "flag", "bigint", "integer")]
# The fields a whole-body index change supplies; the others become null.
INDEX_PATHS = ("document_id", "title", "content")
NEWS_FIELDS = [
    FieldSpec("title", "title", "string", "text"),
    FieldSpec("date", "date", "string", "text"),
    FieldSpec("keyword", "keyword", "string", "keyword"),
    FieldSpec("source", "source", "string", "keyword"),
    FieldSpec("link", "link", "string", "keyword"),
]
CONTACT_FIELDS = [
    FieldSpec("name", "name", "string", "keyword"),
    FieldSpec("mobile", "mobile", "string", "keyword"),
    FieldSpec("age", "age", "bigint", "integer"),
]

# Queries of the standing search reports.
TERM = "hocea"
MATCH_QUERY = "HOCEA, 瑊!"
SEARCH_QUERY = "hocea dea 瑊 紆"
SEARCH_ALL_QUERY = "hocea 瑊"
AGE_GT, AGE_LT = 30, 40
ADULT_AGE = 18
PLACEHOLDER_AGES = (0, -1, 999)
NEWS_KEYWORD = "Credit"


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _changes(spark: SparkSession, base: str, *ops: str) -> DataFrame:
    ch = read_table(spark, base, "doc_changes")
    return ch.filter(F.col("op").isin(*ops)) if ops else ch


def load_articles(spark: SparkSession, base: str, root: str) -> tuple[DataFrame, dict]:
    """Creates the article collection if absent and loads the articles by their ids."""
    coll = docs.doc_create(spark, os.path.join(root, "v0"), ARTICLE_FIELDS)
    obs = Observation("article_load")
    loaded = docs.doc_bulk_keyed(coll, read_table(spark, base, "articles"), ARTICLE_FIELDS, ["seq"], obs)
    out = _write(loaded, os.path.join(root, "v1"))
    counts = obs.get
    spark.createDataFrame([(int(counts.get("loaded", 0)), int(counts.get("rejected", 0)))],
                          "loaded bigint, rejected bigint").write.mode("overwrite").parquet(
        os.path.join(root, "load_counts"))
    return out, counts


def article_bulk_load(spark: SparkSession, base: str) -> DataFrame:
    coll, _ = load_articles(spark, base, run_dir(spark, "articles"))
    return coll


def article_collection(spark: SparkSession, base: str) -> DataFrame:
    return article_bulk_load(spark, base)


def full_article_collection(spark: SparkSession, base: str, with_flag: bool = False) -> DataFrame:
    """Articles by id from the latest row, with author, tags and empty stats (and flag)."""
    rows = read_table(spark, base, "articles").filter(F.col("_id").isNotNull())
    latest = docs.latest_by(rows.select("_id", "document_id", "title", "content", "author", "tags", "seq"),
                            "_id", ["seq"])
    fields = ARTICLE_FLAG_FIELDS if with_flag else ARTICLE_FULL_FIELDS
    return _write(docs.conform(latest, fields), os.path.join(run_dir(spark, "articles-full"), "v1"))


def news_index_load(spark: SparkSession, base: str) -> DataFrame:
    """Creates the news collection and appends every crawled row under a stable generated id."""
    root = run_dir(spark, "news")
    coll = docs.doc_create(spark, os.path.join(root, "v0"), NEWS_FIELDS)
    rows = spark.read.parquet(os.path.join(base, "news_items.parquet"))
    return _write(docs.doc_append(coll, rows, NEWS_FIELDS, load_id="news_items"),
                  os.path.join(root, "v1"))


def contact_bulk_load(spark: SparkSession, base: str) -> DataFrame:
    """Numbers contacts 1..n in file and line order and stores them under those ids."""
    root = run_dir(spark, "contacts")
    coll = docs.doc_create(spark, os.path.join(root, "v0"), CONTACT_FIELDS)
    rows = read_table(spark, base, "contacts")
    return _write(docs.doc_bulk_numbered(coll, rows, CONTACT_FIELDS, ["file_name", "line_no"], dense_positions),
                  os.path.join(root, "v1"))


def exchange_doc_load(spark: SparkSession, base: str) -> DataFrame:
    """Loads exchange documents as variants; rejects and counts those that do not parse.

    The ids and number of rejected documents, and the shapes of all fields, are
    stored beside the collection.
    """
    root = run_dir(spark, "exchanges")
    raw = read_table(spark, base, "exchange_docs")
    parsed = raw.select(F.col("exchange_id").alias("_id"),
                        F.when(is_json_object(F.col("doc")), F.try_parse_json(F.col("doc"))).alias("body"))
    loaded = _write(parsed.filter(F.col("body").isNotNull()), os.path.join(root, "v1"))
    parsed.filter(F.col("body").isNull()).select("_id").write.mode("overwrite").parquet(
        os.path.join(root, "rejected"))
    raw_counts = parsed.agg(F.count("body").alias("loaded"), F.count_if(F.col("body").isNull()).alias("rejected"))
    raw_counts.write.mode("overwrite").parquet(os.path.join(root, "counts"))
    loaded.agg(F.schema_of_variant_agg("body").alias("shape")).write.mode("overwrite").parquet(
        os.path.join(root, "shape"))
    return loaded


def _as_array(v) -> object:
    """A variant holding one object or an array, as an array of variants."""
    is_obj = F.schema_of_variant(v).startswith("OBJECT")
    return F.coalesce(F.try_variant_get(v, "$", "array<variant>"), F.when(is_obj, F.array(v)))


def exchange_choices(spark: SparkSession, base: str) -> DataFrame:
    """One row per (exchange, question, answer choice)."""
    coll = exchange_doc_load(spark, base)
    body = F.try_variant_get("body", "$.response.message.body", "variant")
    questions = coll.select("_id", F.try_variant_get(body, "$.surveyCode", "string").alias("survey_code"),
                            F.explode(_as_array(F.try_variant_get(body, "$.paperList.paper.questionList.question",
                                                                  "variant"))).alias("q"))
    choices = questions.select(
        "_id", "survey_code",
        F.try_variant_get("q", "$.questionId", "bigint").alias("question_id"),
        F.try_variant_get("q", "$.type", "bigint").alias("question_type"),
        F.try_variant_get("q", "$.content", "string").alias("content"),
        F.explode(_as_array(F.try_variant_get("q", "$.choiceList.choice", "variant"))).alias("c"))
    return choices.select(
        F.col("_id").alias("exchange_id"), "survey_code", "question_id", "question_type", "content",
        F.try_variant_get("c", "$.choiceId", "string").alias("choice_id"),
        F.try_variant_get("c", "$.choiceValue", "string").alias("choice_value"))


def doc_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Replaces whole article bodies with the latest index change per id."""
    coll = article_collection(spark, base)
    nxt = docs.apply_changes(coll, _changes(spark, base, "index"), ARTICLE_FIELDS, index_paths=INDEX_PATHS)
    return _write(nxt, os.path.join(run_dir(spark, "articles-upsert"), "v2"))


def doc_truncate(spark: SparkSession, base: str) -> DataFrame:
    """Empties the article collection, keeping its fields; reports counts before and after."""
    coll = article_collection(spark, base)
    before = coll.count()
    emptied = _write(docs.doc_truncate(coll), os.path.join(run_dir(spark, "articles-truncate"), "v2"))
    after = emptied.count()
    return spark.createDataFrame([(before, after)], "before bigint, after bigint")


def doc_get(spark: SparkSession, base: str) -> DataFrame:
    coll = article_collection(spark, base)
    ids = _changes(spark, base, "update").select(F.col("doc_id").alias("_id"))
    found, missing = docs.doc_get(coll, ids)
    missing.write.mode("overwrite").parquet(os.path.join(run_dir(spark, "doc-get"), "unmatched"))
    return found


def doc_match_all(spark: SparkSession, base: str) -> DataFrame:
    return article_collection(spark, base)


def doc_patch(spark: SparkSession, base: str) -> DataFrame:
    """Applies partial updates; reports patch ids that matched no document."""
    coll = full_article_collection(spark, base)
    patches = _changes(spark, base, "update")
    root = run_dir(spark, "doc-patch")
    docs.unmatched_ids(coll, patches).write.mode("overwrite").parquet(os.path.join(root, "unmatched"))
    return _write(docs.apply_changes(coll, patches, ARTICLE_FULL_FIELDS, insert=False), os.path.join(root, "v2"))


def doc_set_field(spark: SparkSession, base: str) -> DataFrame:
    coll = full_article_collection(spark, base, with_flag=True)
    nxt = docs.apply_changes(coll, _changes(spark, base, "set"), ARTICLE_FLAG_FIELDS, insert=False)
    return _write(nxt, os.path.join(run_dir(spark, "doc-set"), "v2")).select("_id", "title", "stats_views", "flag")


def doc_remove_field(spark: SparkSession, base: str) -> DataFrame:
    coll = full_article_collection(spark, base)
    nxt = docs.apply_changes(coll, _changes(spark, base, "unset"), ARTICLE_FULL_FIELDS, insert=False)
    return _write(nxt, os.path.join(run_dir(spark, "doc-unset"), "v2"))


def doc_delete_ids(spark: SparkSession, base: str) -> DataFrame:
    coll = article_collection(spark, base)
    ids = _changes(spark, base, "delete").select(F.col("doc_id").alias("_id"))
    kept, missing = docs.doc_delete_ids(coll, ids)
    root = run_dir(spark, "doc-delete")
    missing.write.mode("overwrite").parquet(os.path.join(root, "unmatched"))
    return _write(kept, os.path.join(root, "v2"))


def doc_delete_where(spark: SparkSession, base: str) -> DataFrame:
    """Deletes contacts younger than 18; null ages stay."""
    coll = contact_bulk_load(spark, base)
    return _write(docs.doc_delete_where(coll, F.col("age") < F.lit(ADULT_AGE)),
                  os.path.join(run_dir(spark, "contacts-delete"), "v2"))


def doc_change_replay(spark: SparkSession, base: str) -> DataFrame:
    """Replays the whole change feed and writes the next collection version."""
    coll = full_article_collection(spark, base, with_flag=True)
    nxt = docs.apply_changes(coll, _changes(spark, base), ARTICLE_FLAG_FIELDS, index_paths=INDEX_PATHS)
    return _write(nxt, os.path.join(run_dir(spark, "articles-replay"), "v2"))


def doc_tokenize(spark: SparkSession, base: str) -> DataFrame:
    return search.doc_tokenize(article_collection(spark, base), "title")


def doc_term(spark: SparkSession, base: str) -> DataFrame:
    return search.doc_term(article_collection(spark, base), "title", TERM).select("_id")


def doc_range(spark: SparkSession, base: str) -> DataFrame:
    return search.doc_range(contact_bulk_load(spark, base), "age", gt=AGE_GT, lt=AGE_LT).select("_id", "name", "age")


def doc_match(spark: SparkSession, base: str) -> DataFrame:
    terms = search.analyse(spark, MATCH_QUERY)
    return search.doc_match(article_collection(spark, base), "title", terms).select("_id")


def doc_search(spark: SparkSession, base: str) -> DataFrame:
    terms = search.analyse(spark, SEARCH_QUERY)
    return search.doc_search(article_collection(spark, base), "content", terms)


def doc_search_all(spark: SparkSession, base: str) -> DataFrame:
    terms = search.analyse(spark, SEARCH_ALL_QUERY)
    colls = {"articles": article_collection(spark, base), "news": news_index_load(spark, base)}
    hits = search.doc_search_all(colls, "title", terms, keep=["title", "link"], tie_break=["title", "link"])
    return hits.select("_index", "title", "score")


def strip_emoji(spark: SparkSession, base: str) -> DataFrame:
    rows = read_table(spark, base, "articles")
    return rows.select("seq", strip("title").alias("title"), strip("content").alias("content"))




def collection_delta(spark: SparkSession, base: str) -> DataFrame:
    """What a search server that holds the articles must index or delete after the whole change feed."""
    return docs.collection_delta(full_article_collection(spark, base, with_flag=True), doc_change_replay(spark, base))


def contact_age_repair(spark: SparkSession, base: str) -> DataFrame:
    """Removes placeholder ages from contacts and marks those documents; unknown ids are written beside the result."""
    coll, root = contact_bulk_load(spark, base), run_dir(spark, "contacts-repair")
    ids = coll.filter(F.col("age").isin(*PLACEHOLDER_AGES)).select("_id")
    repaired, unknown = docs.doc_set_fields(coll, ids, {"age": None, "age_removed": F.lit(True)})
    unknown.write.parquet(os.path.join(root, "unmatched"))
    return _write(repaired, os.path.join(root, "v2"))


def news_search(spark: SparkSession, base: str) -> DataFrame:
    """The ten most relevant news titles within one exact keyword."""
    scored = search.bm25_scores(news_index_load(spark, base), "title", search.analyse(spark, SEARCH_ALL_QUERY),
                                keep=["title", "link"], where=F.col("keyword") == NEWS_KEYWORD)
    return search.top_hits(scored, 10, [F.col("score").desc(), F.col("title"), F.col("link")]).select(
        "rank", "title", "link", "score")


# Reference SQL (DuckDB, tables as views of the same names).
STRIP_EMOJI_SQL = r"""
SELECT seq,
  regexp_replace(title, '[^\x00\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}]', '', 'g') AS title,
  regexp_replace(content, '[^\x00\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}]', '', 'g') AS content
FROM articles
"""

ARTICLE_BULK_LOAD_SQL = """
SELECT _id, document_id, title, content FROM (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY seq DESC) AS rn FROM articles WHERE _id IS NOT NULL)
WHERE rn = 1
"""

DOC_MATCH_ALL_SQL = ARTICLE_BULK_LOAD_SQL

DOC_GET_SQL = f"""
SELECT * FROM ({ARTICLE_BULK_LOAD_SQL}) a
WHERE _id IN (SELECT doc_id FROM doc_changes WHERE op = 'update' AND doc_id IS NOT NULL)
"""

DOC_DELETE_IDS_SQL = f"""
SELECT * FROM ({ARTICLE_BULK_LOAD_SQL}) a
WHERE _id NOT IN (SELECT doc_id FROM doc_changes WHERE op = 'delete' AND doc_id IS NOT NULL)
"""

DOC_TRUNCATE_SQL = f"""SELECT count(*) AS "before", CAST(0 AS BIGINT) AS "after" FROM ({ARTICLE_BULK_LOAD_SQL})"""

CONTACT_BULK_LOAD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) AS VARCHAR) AS _id, name, mobile, age FROM contacts
"""

DOC_DELETE_WHERE_SQL = f"SELECT * FROM ({CONTACT_BULK_LOAD_SQL}) WHERE NOT coalesce(age < 18, false)"

DOC_RANGE_SQL = f"SELECT _id, name, age FROM ({CONTACT_BULK_LOAD_SQL}) WHERE age > 30 AND age < 40"

CONTACT_AGE_REPAIR_SQL = f"""
SELECT _id, name, mobile, CASE WHEN age NOT IN (0, -1, 999) THEN age END AS age,
       CASE WHEN age IN (0, -1, 999) THEN true END AS age_removed
FROM ({CONTACT_BULK_LOAD_SQL})
"""
