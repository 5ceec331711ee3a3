"""Copies of traces for people who must not see personal values."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells that say nothing about a person. All others are personal, new ones too.
OPEN_QUALIFIERS = ("req.connector", "req.dateTime", "req.os", "req.appVersion", "req.channel", "req.amount", "req.term",
                   "req.method", "rep.cost", "rep.returnCode", "rep.status", "rep.code", "rep.subCode")
SHORTEST_SECRET = 16
HASH_BLOCK = 64


def keyed_digest(text: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text as lowercase hex. Without the secret, nobody can try out texts."""
    if len(secret) < SHORTEST_SECRET:
        raise ValueError(f"the secret needs at least {SHORTEST_SECRET} bytes")
    key = (hashlib.sha256(secret).digest() if len(secret) > HASH_BLOCK else secret).ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def shareable_cells(latest: DataFrame, secret: bytes, open_qualifiers: tuple[str, ...] = OPEN_QUALIFIERS) -> DataFrame:
    """Latest cells with open values as they are and a pseudonym in place of every personal one.

    Equal values have equal pseudonyms in all flows, families and qualifiers, and
    in every copy made with the same secret. The secret is part of the query's
    plan, so event logs of the job must stay as private as the secret itself.
    """
    is_open = F.col("qualifier").isin(*open_qualifiers)
    return latest.select("flow_no", "family", "qualifier", F.when(is_open, F.col("value")).alias("value"),
                         F.when(~is_open, keyed_digest(F.col("value"), secret)).alias("pseudonym"))
