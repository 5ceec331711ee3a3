"""Builders of made-up trace log lines and records for tests (none is real data)."""

import datetime as dt

K = "00000000-0000-0000-0000-000000000001"
PREFIX = "2024-06-01 00:00:00.000 [exec-1] INFO  Gateway - "


def app_request(payload: str, key: str = K) -> str:
    return f"{PREFIX}DeString=[{payload}],ip=10.0.0.1,flowNo={key}"


def marker_line(marker: str, payload: str, key: str = K) -> str:
    return f"{PREFIX}{marker}:{payload},flowNo={key}"


def record(value: str, offset: int, topic: str = "app-gw-trace", partition: int = 0, seconds: int = 0,
           key: str | None = K):
    ts = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)
    return (topic, partition, offset, ts, key, value)


SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
