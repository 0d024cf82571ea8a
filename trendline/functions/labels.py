"""Month label parsing and formatting as native column expressions.

Two parsers coexist on purpose. The strict one turns a label into the first
day of its month and is used for ordering series; the lenient one yields year
and month number for the loaded fact table and defaults an unknown month name
to January. Labels on which they disagree are reported, not reconciled.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January to December.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

LAST_30_DAYS = "Last 30 Days"

_NAME_ALT = "|".join(MONTH_NAMES)
# Full month name in any case, one or more spaces, four-digit year, nothing else.
_STRICT_JAVA = rf"(?i)^({_NAME_ALT}) +([0-9]{{4}})\z"
# The tokens of a label stand between white space.
_FIRST_TOKEN = r"^\s*(\S+)"
_SECOND_INTEGER = r"^\s*\S+\s+([+-]?[0-9]+)(?!\S)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_to_date(label) -> Column:
    """Strict parse: ``'July 2025'`` (any case, inner space runs) -> 2025-07-01, else NULL."""
    s = _col(label)
    ok = s.rlike(_STRICT_JAVA)
    name = F.lower(F.regexp_extract(s, _STRICT_JAVA, 1))
    year = F.regexp_extract(s, _STRICT_JAVA, 2).cast("int")
    month = F.array_position(F.array(*[F.lit(m.lower()) for m in MONTH_NAMES]), name).cast("int")
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def label_is_valid(label) -> Column:
    """True when the label contains 'Last 30 Days' or parses strictly to a date."""
    s = _col(label)
    return s.isNotNull() & (s.contains(LAST_30_DAYS) | s.rlike(_STRICT_JAVA))


def label_to_parts(label, as_of: _dt.date | str) -> tuple[Column, Column]:
    """Lenient parse to ``(year, month_num)``.

    A label containing 'Last 30 Days' takes the year and month of ``as_of``.
    Otherwise the trimmed label is split on white space; the second token must
    be an optionally signed integer (the year), and the first token gives the
    month number when it is a month name in exact case, else 1. Anything else
    gives two NULLs.
    """
    s = _col(label)
    as_of_date = F.lit(as_of).cast("date")
    year = F.regexp_extract(s, _SECOND_INTEGER, 1).try_cast("int")
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.regexp_extract(s, _FIRST_TOKEN, 1)).cast("int")
    month_num = F.when(year.isNotNull(), F.when(pos > 0, pos).otherwise(F.lit(1)))
    recent = s.contains(LAST_30_DAYS)
    y = F.when(recent, F.year(as_of_date)).otherwise(year)
    m = F.when(recent, F.month(as_of_date)).otherwise(month_num)
    return y.cast("int"), m.cast("int")


def date_to_label(d) -> Column:
    """Date -> full English month name, a space and the four-digit year."""
    d = _col(d)
    name = F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(d))
    return F.when(d.isNotNull(), F.concat(name, F.lit(" "), F.lpad(F.year(d).cast("string"), 4, "0")))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def month_sin(month_num) -> Column:
    """sin(2 pi m / 12), evaluated in that order."""
    return F.sin(F.lit(2.0 * math.pi) * _col(month_num) / F.lit(12.0))


def month_cos(month_num) -> Column:
    """cos(2 pi m / 12), evaluated in that order."""
    return F.cos(F.lit(2.0 * math.pi) * _col(month_num) / F.lit(12.0))
