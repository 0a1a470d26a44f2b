"""Lenient readers for text leaves of the raw feed documents.

Raw documents are parsed with schemas whose leaves are all text, so that a
number sent as a string, a boolean sent as text or a JSON number where text was
expected all survive parsing. These helpers turn such text into typed values
without ever raising: anything unreadable becomes NULL. They are plain Column
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File stamps look like 20241009T210000Z (UTC).
STAMP_REGEX = r"(\d{8}T\d{6}Z)"
STAMP_FORMAT = "yyyyMMdd'T'HHmmss'Z'"

# An ISO-8601 date-time: 'T' or a space between date and time, optional
# seconds and fraction, then 'Z', a +hh:mm / -hh:mm offset, or nothing (UTC).
_ISO_DATETIME = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: Column | str) -> Column:
    """Number or numeric text to int, dropping any fractional part.

    '31', 31, ' 31 ' and '31.9' give 31; '-3.5' gives -3; '--', 'n/a', '' and
    values outside the int range give NULL.
    """
    # A plain fraction is cut off as text, since a decimal of fewer places would round it.
    text = _col(c).cast("string")
    whole = F.regexp_replace(text, r"^(\s*[+-]?\d+)\.\d*(\s*)$", "$1$2")
    # Most values are plain integers, which need none of this.
    return F.coalesce(text.try_cast("int"), whole.try_cast("decimal(38,6)").try_cast("int"))


def to_bool(c: Column | str) -> Column:
    """'true' / 'false' in any letter case (or JSON booleans) to boolean, else NULL."""
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def to_utc_timestamp_iso(c: Column | str) -> Column:
    """ISO-8601 text to a timestamp; a value without zone is read as UTC.

    Accepts 'T' or a space as separator, minutes-only times, fractions of a
    second and 'Z' or '+hh:mm' offsets. Anything else ('TBD', '') is NULL.
    The session time zone must be UTC for zone-less values (see
    ``huddle.session.configure``).
    """
    s = F.trim(_col(c))
    # Normalise the separator and add ':00' when the seconds are missing,
    # which the built-in cast does not accept before a zone designator.
    normal = F.regexp_replace(
        s, r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(?!:)", "$1T$2:00"
    )
    normal = F.regexp_replace(normal, r"^(\d{4}-\d{2}-\d{2}) ", "$1T")
    return F.when(s.rlike(_ISO_DATETIME), normal.try_cast("timestamp"))


def path_stamp_text(path: Column | str) -> Column:
    """The last yyyyMMdd'T'HHmmss'Z' stamp found in a file path, as text (or NULL)."""
    p = _col(path)
    # Greedy prefix so the capture is the last stamp in the path.
    found = F.regexp_extract(p, r"^.*" + STAMP_REGEX, 1)
    return F.when(found != "", found)


def stamp_to_timestamp(stamp: Column | str) -> Column:
    """A UTC file stamp such as 20241009T210000Z to a timestamp."""
    return F.try_to_timestamp(_col(stamp), F.lit(STAMP_FORMAT))


def path_stamp(path: Column | str) -> Column:
    """The landing time encoded in a file path, as a UTC timestamp."""
    return stamp_to_timestamp(path_stamp_text(path))


def format_stamp(ts: Column | str) -> Column:
    """A timestamp rendered as a file stamp (UTC session)."""
    return F.date_format(_col(ts), STAMP_FORMAT)
