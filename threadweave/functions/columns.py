"""Scalar column functions.

All of them are built from Spark SQL expressions, so they stay inside
whole-stage code generation and are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds written as text: 1 to 10 decimal digits once spaces are trimmed.
# Anything else (exponent form, milliseconds, 'n/a', empty) is not a time.
EPOCH_SECONDS_PATTERN = r"^[0-9]{1,10}$"

# A monthly archive file name, RC_YYYY-MM, as the last path segment.
ARCHIVE_FILE_PATTERN = r"(?:^|/)RC_([0-9]{4})-([0-9]{2})$"

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(text) -> Column:
    """Epoch seconds from text, or null when the text is not 1-10 digits."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(EPOCH_SECONDS_PATTERN), trimmed.cast("bigint"))


def epoch_millis(seconds) -> Column:
    """Seconds to milliseconds, the unit of the stored indexes."""
    return _col(seconds) * F.lit(1000)


def utc_date(seconds) -> Column:
    """The UTC calendar date of epoch seconds, by integer day arithmetic."""
    days = F.floor(_col(seconds) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def month_label(seconds) -> Column:
    """'YYYY_MM' of epoch seconds in UTC."""
    d = utc_date(seconds)
    return F.format_string("%04d_%02d", F.year(d), F.month(d))


def normalize_month(label: str) -> str:
    """'2024_1' or '2024_01' -> '2024_01' (a month argument typed by a user)."""
    year, month = label.replace("-", "_").split("_")
    return f"{int(year):04d}_{int(month):02d}"


def month_from_path(path) -> Column:
    """'YYYY_MM' from a path whose last segment is RC_YYYY-MM, else null."""
    p = _col(path)
    year = F.regexp_extract(p, ARCHIVE_FILE_PATTERN, 1)
    month = F.regexp_extract(p, ARCHIVE_FILE_PATTERN, 2)
    return F.when(p.rlike(ARCHIVE_FILE_PATTERN), F.concat_ws("_", year, month))


def hour_start(ts) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def pair_key(a, b) -> Column:
    """Sorted pair of names joined by one space: 'smaller larger'."""
    a, b = _col(a), _col(b)
    return F.concat_ws(" ", F.least(a, b), F.greatest(a, b))


def edge_label(weight, user) -> Column:
    """The cached 'weight user' label of a fellow."""
    return F.concat_ws(" ", _col(weight).cast("string"), _col(user))


def draw_index(key, n, seed: int = 42) -> Column:
    """A repeatable uniform draw in [0, n): the first 8 hex digits of
    md5('<seed>:<key>') read as an integer, modulo n."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    n = F.lit(n) if isinstance(n, int) else _col(n)
    return F.when(n > 0, F.pmod(value, n))


def mark_random(user) -> Column:
    """Mark a fallback (randomly drawn) row by appending '*' to the author."""
    return F.concat(_col(user), F.lit("*"))
