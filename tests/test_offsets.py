"""Batch counts, offset ranges and ledger commits on small made-up streams."""

import datetime as dt

from tracelake.operators import offsets as off

T0 = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
REC = "topic string, partition int, offset bigint"
LEDGER = "topic string, partitions int, groupid string, offset bigint, updated_at timestamp"


def test_one_batch_range_and_commits(spark):
    recs = spark.createDataFrame([("t", 0, o) for o in range(5, 10)], REC)
    ranges = [tuple(r) for r in off.offset_ranges(recs).select("from_offset", "until_offset").collect()]
    assert ranges == [(5, 10)]
    empty = spark.createDataFrame([], LEDGER)
    adv = off.offsets_advance(off.latest_commits(empty), recs, "g").collect()
    rp = off.offsets_replay_point(recs, "g").collect()
    assert [r.offset for r in adv] == [10] and [r.offset for r in rp] == [5]


def test_resume_from_stored_offsets(spark):
    recs = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in range(5, 15)] + [("t", 0, 12)], REC)
    ledger = spark.createDataFrame([("t", 0, "g", 3, T0), ("t", 0, "g", 10, T0 + dt.timedelta(1)),
                                    ("t", 0, "g", 11, T0), ("t", 1, "other", 14, T0), ("t", 7, "g", 1, T0)], LEDGER)
    read, loss = off.resume_from_offsets(recs, ledger, "g", ["t"])
    got = sorted(tuple(r) for r in off.distinct_coordinates(read).collect())
    assert got == [("t", 0, o) for o in range(10, 15)] + [("t", 1, o) for o in range(5, 15)]
    assert loss.count() == 0


def test_batch_count_counts_distinct(spark):
    recs = spark.createDataFrame([("t", 0, 1), ("t", 0, 1), ("t", 1, 1), ("t", 0, 700)], REC)
    assert sorted(tuple(r) for r in off.batch_count(recs).collect()) == [(0, 2), (1, 1)]


def test_replay_point_idle_partition(spark):
    recs = spark.createDataFrame([("t", 0, 100), ("t", 0, 1001), ("t", 0, 1003), ("t", 1, 7), ("t", 1, 9)], REC)
    got = {r.partitions: r.offset for r in off.offsets_replay_point(recs, "g").collect()}
    assert got == {0: 1001, 1: 10}


def test_consumer_lag(spark):
    recs = spark.createDataFrame([("t", 0, 4), ("t", 1, 9)], REC)
    ledger = spark.createDataFrame([("t", 0, "g", 3, T0), ("t", 0, "g", 8, T0 + dt.timedelta(1)),
                                    ("t", 5, "g", 1, T0)], LEDGER)
    got = sorted(tuple(r) for r in off.consumer_lag(ledger, recs).collect())
    assert got == [("g", "t", 0, 8, 5, -3), ("g", "t", 1, None, 10, None)]


def test_starting_offsets_json(spark):
    import json
    recs = spark.createDataFrame([("t", 0, 4), ("t", 1, 9)], REC)
    ledger = spark.createDataFrame([("t", 0, "g", 3, T0), ("t", 0, "g", 8, T0 + dt.timedelta(1))], LEDGER)
    got = json.loads(off.starting_offsets_json(off.latest_commits(ledger, "g", ["t"]), recs))
    assert got == {"t": {"0": 8, "1": -2}}


def test_tracked_count_restart(spark, scratch):
    import os

    from tracelake.plans.offset_jobs import tracked_count
    recs = spark.createDataFrame([("t", p, o, T0, None, "v") for p in (0, 1) for o in range(490, 520)],
                                 "topic string, partition int, offset bigint, timestamp timestamp, key string, "
                                 "value string")
    ledger = spark.createDataFrame([("t", 0, "g", 500, T0)], LEDGER)
    first = tracked_count(recs, ledger, "g", ["t"], os.path.join(scratch, "c1"), os.path.join(scratch, "l1"))
    assert sorted(tuple(r) for r in first.collect()) == [(0, 10), (1, 40)]
    current = sorted(tuple(r) for r in spark.read.parquet(os.path.join(scratch, "l1", "ledger")).collect())
    assert current == [("g", "t", 0, 520), ("g", "t", 1, 520)]
    history = spark.read.parquet(os.path.join(scratch, "l1", "ledger_history"))
    again = tracked_count(recs, history, "g", ["t"], os.path.join(scratch, "c2"), os.path.join(scratch, "l2"))
    assert again.count() == 0
    before_commit = tracked_count(recs, ledger, "g", ["t"], os.path.join(scratch, "c3"), os.path.join(scratch, "l3"))
    assert sorted(tuple(r) for r in before_commit.collect()) == [(0, 10), (1, 40)]
