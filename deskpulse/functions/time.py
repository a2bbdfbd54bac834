"""Time expressions: strict ISO-8601 parsing and UTC calendar arithmetic.

Sources send instants as text in several ISO-8601 forms: ``...Z`` whole
seconds, microseconds with ``+00:00``, other offsets such as ``+03:00``, a space
instead of ``T``, or no zone at all (read as UTC). Spark's timestamp cast reads
all of these but also accepts a bare date or a partial time, so the text is
first matched against the ISO shape and only then cast. Impossible dates
(``2026-02-30``) cast to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date, 'T' or space, time, optional fraction, optional 'Z' or +-HH:MM offset
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_shaped(text: Column | str) -> Column:
    """True when the text has the ISO-8601 instant shape (not yet checked as a real date)."""
    return _col(text).rlike(ISO_INSTANT_PATTERN)


def parse_iso(text: Column | str) -> Column:
    """ISO-8601 text to a UTC instant; NULL for NULL, malformed text or impossible dates.

    Needs the session time zone to be UTC so that text without a zone means UTC.
    """
    text = _col(text)
    return F.when(is_iso_shaped(text), text.try_cast("timestamp"))


def parse_iso_strict(text: Column | str, what: str) -> Column:
    """As ``parse_iso``, but non-NULL text that does not parse fails the query."""
    text = _col(text)
    parsed = parse_iso(text)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} is not an ISO-8601 instant: "), text)),
    ).otherwise(parsed)


def to_whole_second(ts: Column | str) -> Column:
    """The instant with its fraction of a second dropped."""
    return F.date_trunc("second", _col(ts))


def floor_minute(ts: Column | str) -> Column:
    return F.date_trunc("minute", _col(ts))


def floor_hour(ts: Column | str) -> Column:
    return F.date_trunc("hour", _col(ts))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(d)).cast("date")


def iso_utc_text(ts: Column | str) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ssZ`` text in UTC."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")
