"""Scalar column expressions used by the curated and analytics projections.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A profile id: 8-4-4-4-12 hexadecimal digits, either case, nothing around it.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# A digest as stored by pseudonymize: 64 lower-case hexadecimal digits.
HEX_DIGEST_PATTERN = r"^[0-9a-f]{64}\z"

# White space at either end of a text, Unicode-aware.
_EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+\z"

# A birth date: leading yyyy-mm-dd, then nothing or a 'T' and a time part.
_DATE_PREFIX_PATTERN = r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})(T.*)?\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First and last name joined by one space; nulls skipped, '' if both null."""
    return F.concat_ws(" ", _col(first), _col(last))


def full_address(city: ColumnOrName, state: ColumnOrName, country: ColumnOrName) -> Column:
    """City, state and country joined by ', '; nulls skipped, empty strings kept."""
    return F.concat_ws(", ", _col(city), _col(state), _col(country))


def pseudonymize(c: ColumnOrName) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text exactly as given; null stays null.

    This is pseudonymisation, not anonymisation: the digest is unsalted, so
    equal inputs give equal digests and can be joined on.
    """
    return F.sha2(_col(c), 256)


def birth_date(c: ColumnOrName) -> Column:
    """The date in the leading ``yyyy-mm-dd`` of an ISO 8601 text, else null.

    Date-only text and text followed by ``T<time>`` are accepted; junk,
    other formats and impossible dates (month 13, 29 February of a common
    year) give null.
    """
    text = _col(c)
    prefix = F.regexp_extract(text, _DATE_PREFIX_PATTERN, 1)
    return F.when(prefix != "", F.try_to_date(prefix, "yyyy-MM-dd"))


def age_years(dob: ColumnOrName, as_of: dt.date | str | Column | None = None) -> Column:
    """Whole days from the birth date to ``as_of``, divided by 365, truncated.

    This is the ingest job's age formula, not a legal age: it ignores leap
    days, so it can turn a year older a few days early. ``as_of`` defaults to
    the current date. A birth date after ``as_of`` by less than a year gives 0.
    """
    if as_of is None:
        ref = F.current_date()
    elif isinstance(as_of, Column):
        ref = as_of
    else:
        ref = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))
    days = F.datediff(ref, birth_date(dob))
    return (days / F.lit(365)).cast("int")


def email_domain(email: ColumnOrName) -> Column:
    """Text after the first '@' up to the next '@' or the end, case kept.

    A null email or one without '@' gives ''; 'a@b@c' gives 'b'; 'x@' gives ''.
    """
    return F.coalesce(F.split_part(_col(email), F.lit("@"), F.lit(2)), F.lit(""))


def is_uuid(c: ColumnOrName) -> Column:
    """True when the text is exactly a hyphenated UUID; null for null input."""
    return _col(c).rlike(UUID_PATTERN)


def recovered_uuid(c: ColumnOrName) -> Column:
    """The lower-case hyphenated form of a UUID in another notation, else null.

    White space around the id is ignored, then one pair of braces; its 32 digits may
    be in either case, and lack their hyphens.
    """
    bare = F.regexp_replace(F.regexp_replace(_col(c), _EDGE_SPACE_PATTERN, ""), r"(?s)^\{(.*)\}\z", "$1")
    digits = F.lower(F.replace(bare, F.lit("-"), F.lit("")))
    parts = [F.substring(digits, at, size) for at, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.when(is_uuid(bare) | bare.rlike(r"^[0-9a-fA-F]{32}\z"), F.concat_ws("-", *parts))


def is_hex_digest(c: ColumnOrName) -> Column:
    """True when the text is exactly 64 lower-case hexadecimal digits."""
    return _col(c).rlike(HEX_DIGEST_PATTERN)


def normalise_text_key(c: ColumnOrName) -> Column:
    """Surrounding white space (any Unicode space) trimmed and letters lower-cased.

    Used to match ids and emails as typed by people against stored values.
    """
    return F.lower(F.regexp_replace(_col(c), _EDGE_SPACE_PATTERN, ""))
