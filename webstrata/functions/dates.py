"""Date and time expressions.

Every parse goes through an explicit pattern after a full-match regular
expression, so bare years, bare times and relative words never turn into
instants, and impossible calendar dates become null.  Text without a zone
is read as UTC by writing the ``Z`` into the canonical form, which keeps
the results independent of the session time zone.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CANONICAL = "yyyy-MM-dd'T'HH:mm:ssXXX"

_LOCAL = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"
_OFFSET = r"(?:Z|[+-]\d{2}:\d{2})"

# Full month names accepted in "d <month> yyyy" dates, English then French
# (French spelled with its accents), mapped to month numbers 1 to 12.
ENGLISH_MONTHS = ["january", "february", "march", "april", "may", "june", "july",
                  "august", "september", "october", "november", "december"]
FRENCH_MONTHS = ["janvier", "février", "mars", "avril", "mai", "juin", "juillet",
                 "août", "septembre", "octobre", "novembre", "décembre"]


def _month_map() -> Column:
    pairs = []
    for names in (ENGLISH_MONTHS, FRENCH_MONTHS):
        for i, name in enumerate(names, start=1):
            pairs += [F.lit(name), F.lit(f"{i:02d}")]
    return F.create_map(*pairs)


def _parse(canonical: Column) -> Column:
    return F.try_to_timestamp(canonical, F.lit(CANONICAL))


def strip_space(c: Column) -> Column:
    """Trim leading and trailing white space (not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def iso_instant(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or ``±HH:mm``, as UTC.

    The offset is required; anything else is null.
    """
    return F.when(text.rlike(f"^{_LOCAL}{_OFFSET}$"), _parse(text))


def text_day(text: Column) -> Column:
    """The text before the first ``T`` read as a real ``yyyy-MM-dd`` day."""
    head = F.substring_index(text, "T", 1)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                  F.try_to_date(head, "yyyy-MM-dd"))


def compact_instant(text: Column) -> Column:
    """``yyyyMMddTHHmmssZ`` as UTC, null when malformed."""
    canon = F.regexp_replace(
        text, r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})Z$", "$1-$2-$3T$4:$5:$6Z")
    return F.when(text.rlike(r"^\d{8}T\d{6}Z$"), _parse(canon))


def pattern_date(text: Column, pattern: str) -> Column:
    """A text that fits a pattern of ``yyyy``, ``MM``, ``dd`` and literal characters, at midnight UTC.

    Each letter stands for a digit; a missing month or day is 1.  Text that
    doesn't fit as a whole, or names no real date, is null.
    """
    fields = re.findall("yyyy|MM|dd", pattern)
    if "yyyy" not in fields or len({*fields}) < len(fields):
        raise ValueError(f"a date format has one yyyy and at most one MM and dd: {pattern!r}")
    form = "".join(rf"(\d{{{len(x)}}})" if x in fields else re.sub(r"([^\w\s])", r"\\\1", x) for x in re.split("(yyyy|MM|dd)", pattern))
    field = {x: F.regexp_extract(text, f"^{form}$", i) for i, x in enumerate(fields, 1)}
    day = F.concat_ws("-", *[field.get(x, F.lit("01")) for x in ("yyyy", "MM", "dd")])
    return _parse(F.when(text.rlike(f"^{form}$"), F.concat(day, F.lit("T00:00:00Z"))))


def free_text_date(raw: Column, formats: Sequence[str] = ()) -> Column:
    """Validate and normalise a date written on a page.

    ``formats`` (see :func:`pattern_date`) are tried first, in their order; the
    first that gives a date counts.  Other accepted forms of the trimmed text
    (anything else is null):

    * ``yyyy-MM-ddTHH:mm:ss`` with ``Z``, ``±HH:mm`` or no zone (UTC)
    * ``yyyy-MM-dd`` (midnight UTC)
    * ``dd/MM/yyyy``, optionally followed by `` HH:mm``
    * ``d`` or ``dd``, a full English or French month name, ``yyyy``
    """
    t = strip_space(raw)
    iso = F.when(t.rlike(f"^{_LOCAL}$"), F.concat(t, F.lit("Z"))).when(
        t.rlike(f"^{_LOCAL}{_OFFSET}$"), t)
    day_only = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(t, F.lit("T00:00:00Z")))
    dmy_re = r"^(\d{2})/(\d{2})/(\d{4})(?: (\d{2}):(\d{2}))?$"
    hh = F.regexp_extract(t, dmy_re, 4)
    mm = F.regexp_extract(t, dmy_re, 5)
    dmy = F.when(t.rlike(dmy_re), F.concat(
        F.regexp_extract(t, dmy_re, 3), F.lit("-"), F.regexp_extract(t, dmy_re, 2),
        F.lit("-"), F.regexp_extract(t, dmy_re, 1), F.lit("T"),
        F.when(hh == "", F.lit("00")).otherwise(hh), F.lit(":"),
        F.when(mm == "", F.lit("00")).otherwise(mm), F.lit(":00Z")))
    named_re = r"^(\d{1,2}) (\S+) (\d{4})$"
    month = _month_map()[F.lower(F.regexp_extract(t, named_re, 2))]
    named = F.when(t.rlike(named_re) & month.isNotNull(), F.concat(
        F.regexp_extract(t, named_re, 3), F.lit("-"), month, F.lit("-"),
        F.lpad(F.regexp_extract(t, named_re, 1), 2, "0"), F.lit("T00:00:00Z")))
    return F.coalesce(*[pattern_date(t, x) for x in formats], _parse(F.coalesce(iso, day_only, dmy, named)))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_text(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()),
                         "yyyy-MM-dd'T'HH:mm:ss'Z'")
