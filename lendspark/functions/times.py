"""Time parsing that gives the same answer whatever the session time zone.

Local times are text in `yyyy-MM-dd HH:mm:ss` with no zone; they are read as
UTC. Anything else (unpadded fields, ISO `T`, fractions, missing seconds,
impossible dates) is NULL rather than an error, so dirty rows survive.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of a zero-padded local time; the calendar check is left to the parser.
LOCAL_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# ISO time with a zone of Z, +hh or +hhmm (either sign); no fractions.
ISO_ZONED_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}([0-9]{2})?)\z"
ISO_ZONED_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_strict_local_time(c) -> Column:
    """True when the text is a real zero-padded `yyyy-MM-dd HH:mm:ss` time; NULL for NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), strict_local_time(c).isNotNull())


def strict_local_time(c) -> Column:
    """Timestamp of a strict local time text, taken as UTC; NULL when it does not parse.

    The shape check rejects every lenient form Spark's string-to-timestamp
    cast would accept; what passes is cast with an explicit `Z` zone, which
    validates the calendar (no 30 February, no hour 24) and ignores the
    session time zone. The cast is Spark's built-in parser, cheaper per row
    than a pattern-based parse.
    """
    c = _col(c)
    return F.when(c.rlike(LOCAL_TIME_SHAPE), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def strict_local_date(c) -> Column:
    """Calendar day of a strict local time text; NULL when it does not parse."""
    c = _col(c)
    return F.when(strict_local_time(c).isNotNull(), F.to_date(F.substring(c, 1, 10)))


def strict_local_month(c) -> Column:
    """`yyyy-MM` of a strict local time text; NULL when it does not parse."""
    c = _col(c)
    return F.when(strict_local_time(c).isNotNull(), F.substring(c, 1, 7))


def iso_zoned_time(c, fmt: str = ISO_ZONED_FORMAT) -> Column:
    """Instant of an ISO time with an explicit zone; NULL for any other text."""
    c = _col(c)
    if fmt == ISO_ZONED_FORMAT:
        return F.when(c.rlike(ISO_ZONED_SHAPE), F.try_to_timestamp(c, F.lit(fmt)))
    return F.try_to_timestamp(c, F.lit(fmt))


def utc_date(ts) -> Column:
    """UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour_start(ts) -> Column:
    """Start of the UTC hour holding a timestamp."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))
