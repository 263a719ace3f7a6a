"""Column helpers for topic messages and their payloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def payload_text(value) -> Column:
    """Message bytes as UTF-8 text."""
    return _col(value).cast("string")


def payload_bytes(text) -> Column:
    """UTF-8 length of a text, in bytes (an accented letter counts 2)."""
    return F.octet_length(_col(text)).cast("int")


def documents_count(documents) -> Column:
    """Element count of a list; 0 when empty and -1 when missing, under either ANSI setting."""
    return F.coalesce(F.size(_col(documents)), F.lit(-1))


def processed_at(clock: dt.datetime | None = None) -> Column:
    """Processing time: the query's current time, or a fixed clock (for repeatable runs)."""
    return F.current_timestamp() if clock is None else F.lit(clock).cast("timestamp")
