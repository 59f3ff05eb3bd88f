"""Text and date column functions for article data.

All are native column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by clean_text: Unicode letters (L), Unicode numbers (N),
# underscore and the punctuation . , ! ? ; : - ( )
CLEAN_TEXT_DROP = r"[^\p{L}\p{N}_.,!?;:()\-]+"

# A whole ISO-8601 timestamp: date, 'T', hh:mm:ss, optional fraction,
# optional 'Z' or +hh:mm / -hh:mm offset.
# Java patterns; \z anchors at the very end (``$`` would also accept a
# trailing line break).
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
ISO_OFFSET = r"(Z|[+-]\d{2}:\d{2})\z"
# A plain date: year, then month and day of one or two digits.
PLAIN_DATE = r"^\d{4}-\d{1,2}-\d{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Collapse every run of characters outside the kept set into one space.

    Null becomes ''.  Leading and trailing spaces are trimmed.  Idempotent.
    """
    replaced = F.regexp_replace(F.coalesce(_col(c), F.lit("")), CLEAN_TEXT_DROP, " ")
    return F.trim(replaced)


def slug_url(title: Column | str, prefix: str) -> Column:
    """``prefix`` + lower-cased title, spaces to '-', ',' and ':' removed."""
    return F.concat(F.lit(prefix), F.translate(F.lower(_col(title)), " ,:", "-"))


def parse_post_date(c: Column | str) -> Column:
    """The calendar date a feed or article date string names, as written.

    A string holding 'T' must be a whole ISO timestamp; its first ten
    characters give the date, whatever the offset.  Otherwise it must be
    year-month-day with one- or two-digit month and day.  Anything else,
    including impossible dates, is null.
    """
    raw = _col(c)
    is_iso = raw.contains("T")
    iso_date = F.when(raw.rlike(ISO_TIMESTAMP) & _iso_instant(raw).isNotNull(),
                      F.try_to_date(F.substring(raw, 1, 10), "yyyy-MM-dd"))
    plain = F.when(raw.rlike(PLAIN_DATE), F.try_to_date(raw, "yyyy-M-d"))
    return F.when(is_iso, iso_date).otherwise(plain)


def _iso_instant(raw: Column) -> Column:
    # A string without an offset denotes UTC, whatever the session zone.
    with_zone = F.when(raw.rlike(ISO_OFFSET), raw).otherwise(F.concat(raw, F.lit("Z")))
    return F.try_to_timestamp(with_zone)


def parse_post_instant(c: Column | str) -> Column:
    """The UTC instant a feed or article date string denotes, or null.

    ISO timestamps keep their offset; plain dates mean midnight UTC.
    """
    raw = _col(c)
    iso = F.when(raw.rlike(ISO_TIMESTAMP), _iso_instant(raw))
    plain_date = F.when(raw.rlike(PLAIN_DATE), F.try_to_date(raw, "yyyy-M-d"))
    plain = F.timestamp_seconds(F.unix_date(plain_date).cast("long") * F.lit(86400))
    return F.when(raw.contains("T"), iso).otherwise(plain)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
