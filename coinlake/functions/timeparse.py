"""Parsing of timestamp and date text. Every parse is format-guarded so that
lenient casts (a bare year, a bare time of day) never pass as instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T' or space, hh:mm:ss, optional fraction, and an
# optional 'Z' or +hh:mm / -hh:mm offset. Without an offset the text is UTC.
ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|z|[+-][0-9]{2}:?[0-9]{2})?$"
)

# Other ISO-8601 forms: basic dates and times, no seconds.
_OTHER_ISO = (
    r"^([0-9]{4})-?([0-9]{2})-?([0-9]{2})[T ]([0-9]{2}):?([0-9]{2})(?::?([0-9]{2})(\.[0-9]+)?)?"
    r"(Z|z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)

# Epoch milliseconds of the years 1 to 9999, which timestamps can show.
_FIRST_MS, _LAST_MS = -62_135_596_800_000, 253_402_300_799_999

# Zone-less local time with a 'T' separator and an optional fraction.
ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

# Strict calendar date.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to a timestamp; null for any other text.

    Requires the session time zone to be UTC so zone-less text reads as UTC.
    """
    part = lambda i: F.regexp_extract(text, _OTHER_ISO, i)
    seconds = F.when(part(6) == "", "00").otherwise(part(6))
    zone = F.regexp_replace(part(8), r"^([+-]\d\d):?(\d\d)?$", "$1:$2")
    zone = F.when(zone.endswith(":"), F.concat(zone, F.lit("00"))).otherwise(zone)
    full = F.concat(F.concat_ws("-", part(1), part(2), part(3)), F.lit("T"), F.concat_ws(":", part(4), part(5), seconds), part(7), zone)
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp")).when(text.rlike(_OTHER_ISO), full.try_cast("timestamp"))


def is_epoch_ms(ms: Column) -> Column:
    """Whether a number is a time in milliseconds from year 1 to 9999."""
    return ms.between(_FIRST_MS, _LAST_MS)


def from_epoch_ms(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    return F.timestamp_millis(F.when(is_epoch_ms(ms), ms))


def parse_local_utc(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.f]`` text read as UTC; null for any other text."""
    return F.when(text.rlike(ISO_LOCAL), text.try_cast("timestamp"))


def strict_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date. Unparseable text fails the query, so a
    bad load date can never slip into a table silently."""
    return F.to_date(text, "yyyy-MM-dd")


def hour_of(ts: Column) -> Column:
    """The UTC hour holding ``ts``."""
    return F.date_trunc("hour", ts)


def iso_micros(ts: Column) -> Column:
    """Timestamp as zone-less UTC text with six fraction digits."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
