"""Column functions: JSON strictness, in-line de-duplication, time and text."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tracelake.functions.json import is_json_object, last_wins
from tracelake.functions.text import strip_emoji, tokenize
from tracelake.functions.time import epoch_millis_text, utc_text


def test_is_json_object(spark):
    cases = {
        '{"a":1}': True, '  {"a":1} ': True, '{"a":1}\r\n': True, '{}': True, '{"a":1,"a":2}': True,
        '{"a":1}junk': False, '{"a":1}{"b":2}': False, '{"a":1},': False, '{"a":1}]': False,
        '[1,2]': False, '"x"': False, 'null': False, "{'a':1}": False, '{"a":NaN}': False, '{"cost":': False,
        '': False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r.p: r.ok for r in df.select("p", is_json_object(F.col("p")).alias("ok")).collect()}
    assert got == cases


def test_last_wins(spark):
    df = spark.sql("SELECT array(named_struct('q','a','v','1'), named_struct('q','b','v','2'), "
                   "named_struct('q','a','v','3')) AS arr")
    got = [tuple(r) for r in df.select(F.explode(last_wins(F.col("arr")))).select("col.*").collect()]
    assert got == [("b", "2"), ("a", "3")]


def test_epoch_millis_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        df = spark.createDataFrame([("1704067200999",), ("soon",), ("",), (None,), ("1.5",), ("-1",)], "t string")
        got = [r.d for r in df.select(epoch_millis_text("t", "yyyy-MM-dd HH:mm:ss").alias("d")).collect()]
        ts = spark.createDataFrame([(dt.datetime(2024, 6, 15, 12, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
        text = ts.select(utc_text("ts").alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2024-01-01 00:00:00", "", "", "", "", "1969-12-31 23:59:59"]
    assert text == "2024-06-15 12:00:00"


def test_strip_emoji_golden(spark):
    text = "a\U0001F600☀\u0001\t中\U00020000"
    got = spark.createDataFrame([(text,), (None,)], "t string").select(strip_emoji("t").alias("s")).collect()
    assert [r.s for r in got] == ["a☀\t中", None]


@settings(max_examples=25, deadline=None)
@given(st.text(max_size=40))
def test_strip_emoji_idempotent(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    once = df.select(strip_emoji("t").alias("t"))
    twice = once.select(strip_emoji("t").alias("t"))
    assert once.first().t == twice.first().t
    assert all(c in "\x00\t\n\r" or 0x20 <= ord(c) <= 0xD7FF or 0xE000 <= ord(c) <= 0xFFFD for c in once.first().t)


def test_tokenize_rules(spark):
    df = spark.createDataFrame([("Red Fox, 中文ab12!",), ("HOCEA, 瑊!",), (None,), ("",)], "t string")
    got = [r.k for r in df.select(tokenize("t").alias("k")).collect()]
    assert got == [["red", "fox", "中", "文", "ab12"], ["hocea", "瑊"], [], []]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.sampled_from(["Red", "fox", "中", "x1", "DOG"]), max_size=6),
       st.sampled_from([" ", ", ", "!? ", "  -- "]))
def test_tokenize_laws(spark, words, sep):
    a = " ".join(words)
    b = sep.join(w.upper() for w in words)
    df = spark.createDataFrame([(a, b)], "a string, b string")
    r = df.select(tokenize("a").alias("a"), tokenize("b").alias("b")).first()
    assert r.a == r.b


def test_epoch_millis_in_another_zone(spark):
    df = spark.createDataFrame([("1704067200999",)], "t string")
    got = df.select(epoch_millis_text("t", "yyyy-MM-dd HH:mm:ss", tz="Asia/Shanghai").alias("d")).first().d
    assert got == "2024-01-01 08:00:00"
