"""Database mirror, offset counts, identities, sessions, offset gaps and collection differences.

Each equals a plain Python version on rows that are made up for the tests.
"""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tracelake.operators import devices, documents, offsets
from tracelake.plans.mirror import DatabaseMirror, keyed_changes, rejected_changes
from tracelake.sources.records import ENVELOPE_SCHEMA
from tracelake.streaming import offset_counts

START = dt.datetime(2024, 6, 1)


def test_mirror_applies_events_in_any_order(spark, scratch):
    rng = random.Random(1)
    records, want = [], {}
    for offset in range(300):
        key, kind = str(rng.randrange(25)), rng.choice(["INSERT", "UPDATE", "DELETE", "ALTER", "insert"])
        row = {"id": key, "n": str(offset), "note": rng.choice([None, "x"])}
        value = json.dumps({"database": "loan", "table": f"t{int(key) % 2}", "type": kind, "data": rng.choice([row, [row]])})
        records.append(("log", 0, offset, START + dt.timedelta(seconds=offset // 3), None, value))
        if kind in ("INSERT", "UPDATE", "DELETE"):
            want[f"t{int(key) % 2}", key] = None if kind == "DELETE" else row
    records += [("log", 1, 0, START, None, '{"type":'), ("log", 1, 1, START, None, '{"database":"loan","table":"t","type":"INSERT","data":{"n":"1"}}'),
                ("log", 1, 2, START, None, '{"table":"t","type":"DELETE","data":{"id":"1"}}')]
    rng.shuffle(records)
    mirror = DatabaseMirror(spark, f"{scratch}/tables", rows_per_bucket=8)
    assert mirror.rows() is None
    for n, part in enumerate((records[:100], records[100:], records[:150])):
        keyed_changes(spark.createDataFrame(part, ENVELOPE_SCHEMA)).write.parquet(f"{scratch}/changes{n}")
        mirror.apply(spark.read.parquet(f"{scratch}/changes{n}"))
    found = {(r.table_name, r.id): r.fields for r in mirror.rows().collect()}
    assert found == {key: row for key, row in want.items() if row}
    every = spark.createDataFrame(records, ENVELOPE_SCHEMA)
    rejects = {(r.partition, r.offset, r.pos, r.reason) for r in rejected_changes(every, keyed_changes(every)).collect()}
    assert rejects == {(1, 0, None, "bad_json"), (1, 1, 0, "no_key"), (1, 2, 0, "no_key")}


def test_offset_counts_survive_a_stop_between_their_writes(spark, scratch, monkeypatch):
    rows = lambda partition, low, high: [("t", partition, i, START, None, "x") for i in range(low, high) if i % 10]
    commits = spark.createDataFrame([("t", 0, "g", 35, START), ("t", 0, "g", 20, START - dt.timedelta(1)), ("t", 2, "g", 900, START),
                                     ("t", 3, "g", 7, START), ("t", 0, "other", 99, START)],
                                    "topic string, partitions int, groupid string, offset bigint, updated_at timestamp")
    def run():
        stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(f"{scratch}/in")
        query = offset_counts.offset_count_stream(stream, commits, "g", ["t"], f"{scratch}/out", available_now=True)
        query.awaitTermination(120)
    land = lambda batch: spark.createDataFrame(batch, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    land(rows(0, 30, 60) + rows(0, 50, 60) + rows(1, 5, 10) + rows(2, 0, 5))
    run()
    land(rows(0, 55, 80) + rows(1, 10, 12) + rows(3, 40, 45))
    failing = lambda *_: (_ for _ in ()).throw(RuntimeError("stopped"))
    with monkeypatch.context() as patch:
        patch.setattr(offset_counts, "lost_offsets", failing)
        with pytest.raises(Exception, match="stopped"):
            run()
    run()
    ledger = {r.partitions: (r.offset, r.n) for r in offset_counts.current_ledger(spark, f"{scratch}/out").collect()}
    counted = lambda low, high: sum(1 for i in range(low, high) if i % 10)
    assert ledger == {0: (80, counted(35, 80)), 1: (12, counted(5, 12)), 2: (900, 0), 3: (45, counted(40, 45))}
    lost = spark.read.parquet(f"{scratch}/out/lost").collect()
    assert [(r.partitions, r.offset, r.earliest) for r in lost] == [(3, 7, 41)]


def test_identities_over_long_chains_and_a_common_phone(spark):
    pairs = [(f"u{i}", f"{i + k:04d}") for i in range(120) for k in (0, 1)]  # one chain of 241 members
    pairs += [(f"d:{i}", "common") for i in range(400)] + [("alone", None), (None, "only"), ("", "blank"), (" ", "blank"), ("A", "a"), (None, None)]
    requests = spark.createDataFrame(pairs, "uuid string, mobile string")
    root = {}
    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x
    for uuid, mobile in pairs:
        members = [f"{k}:{v}" for k, v in (("uuid", uuid), ("mobile", mobile)) if v]
        for member in members:
            low, high = sorted((find(member), find(members[0])))
            root[high] = low
    found = {f"{r.kind}:{r.value}": r.identity for r in devices.identity_links(requests).collect()}
    assert found == {member: find(member) for member in list(root)}


def test_sessions_of_a_busy_device(spark):
    rng = random.Random(2)
    calls = [("busy", START + dt.timedelta(seconds=rng.randrange(86400)), rng.choice("ab")) for _ in range(3000)]
    calls += [(f"u{rng.randrange(9)}", START + dt.timedelta(minutes=10 * rng.randrange(300)), rng.choice(["a", "b", None])) for _ in range(400)]
    calls += [(None, START, "a"), ("", START, "a"), ("edge", START, None), ("edge", START + dt.timedelta(minutes=30), None),
              ("edge", START + dt.timedelta(minutes=60, microseconds=1), "z")]
    want, last = [], {}
    for uuid, at, connector in sorted(((u, t, c or "") for u, t, c in calls if u)):
        if uuid in last and at - last[uuid][2] <= dt.timedelta(minutes=30):
            last[uuid][2:] = [at, last[uuid][3] + 1, connector]
        else:
            last[uuid] = [uuid, at, at, 1, connector]
            want.append(last[uuid])
    found = devices.device_sessions(spark.createDataFrame(calls, "uuid string, timestamp timestamp, connector string").repartition(4))
    assert sorted((*tuple(r)[:4], r.last_connector or "") for r in found.collect()) == sorted(map(tuple, want))


def test_offset_gaps_within_and_between_stretches(spark):
    present = [3, 4, 4, 7, 9, 10, 11, 40, 41, 59, 60]
    rows = [("t", p, i, START + dt.timedelta(seconds=i)) for p in (0, 1) for i in present] + [("t", 2, 5, START)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp")
    found = offsets.missing_offsets(records, stretch=10).collect()
    gaps = [(5, 7), (8, 9), (12, 40), (42, 59)]
    assert sorted((r.partition, r.from_offset, r.until_offset) for r in found) == [(p, *gap) for p in (0, 1) for gap in gaps]
    assert all(r.before_at == START + dt.timedelta(seconds=r.from_offset - 1) for r in found)
    assert all(r.after_at == START + dt.timedelta(seconds=r.until_offset) for r in found)


def test_difference_of_two_versions_gives_the_new_one(spark):
    schema = "_id string, title string, tags array<string>"
    old = [("1", "a", ["x"]), ("2", None, None), ("3", "c", ["x", None]), ("4", "d", []), ("5", None, None)]
    new = [("1", "a", ["x"]), ("2", None, []), ("3", "c", ["x", None]), ("5", None, None), ("6", None, None)]
    versions = [spark.createDataFrame(rows, schema) for rows in (old, new)]
    delta = {r._id: (r.action, r.title, r.tags) for r in documents.collection_delta(*versions).collect()}
    assert delta == {"2": ("index", None, []), "4": ("delete", None, None), "6": ("index", None, None)}


def test_fields_set_by_id(spark):
    coll = spark.createDataFrame([("1", 5), ("2", None), ("3", 7)], "_id string, age bigint")
    ids = spark.createDataFrame([("1",), ("1",), ("9",), (None,)], "_id string")
    change = {"age": None, "marked": F.lit(True)}
    once, unknown = documents.doc_set_fields(coll, ids, change)
    assert sorted(map(tuple, once.collect())) == [("1", None, True), ("2", None, None), ("3", 7, None)]
    assert [r._id for r in unknown.collect()] == ["9"]
    assert sorted(map(tuple, documents.doc_set_fields(once, ids, change)[0].collect())) == sorted(map(tuple, once.collect()))
