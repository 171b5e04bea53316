"""Row-level rules, all built from JVM-side Spark functions so they stay inside codegen."""

from pyspark.sql import Column, functions as F

# Date spellings the lenient parser accepts, tried in this order. Each pattern comes with
# a guard on the whole (space-trimmed) text: 1-2 digit month and day, a 4-digit year, an
# English month abbreviation in any case.
DATE_FORMATS = [
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"),
    ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"),
    ("d-MMM-yyyy", r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}\z"),
]

# An integer as the raw table types it: an optional minus sign and ASCII digits only.
_INTEGER_TEXT = r"^-?[0-9]+\z"


def age_accepted(age: Column) -> Column:
    """True when the age text types as BIGINT: NULL, empty, or a whole number in range.

    ' 42', '42.5', '1e2' and 'abc' are refused; so is a number outside the BIGINT range.
    """
    return (age.isNull() | (age == "")
            | (age.rlike(_INTEGER_TEXT) & age.try_cast("bigint").isNotNull()))


def typed_age(age: Column) -> Column:
    """The age as BIGINT; empty text and refused text give NULL."""
    return F.when(age.rlike(_INTEGER_TEXT), age.try_cast("bigint"))


def lenient_date(text: Column, formats=DATE_FORMATS) -> Column:
    """Parse a departure date: the first pattern that reads the whole trimmed text as a
    real calendar date wins; anything else (including '2/30/2024', '6/28/24') is NULL."""
    t = F.trim(text)
    out = None
    for pattern, guard in formats:
        parsed = F.when(t.rlike(guard), F.try_to_date(t, pattern))
        out = parsed if out is None else F.coalesce(out, parsed)
    return out


def full_name(first: Column, last: Column) -> Column:
    """'first last', NULL when either part is NULL (standard SQL concatenation)."""
    return F.concat(first, F.lit(" "), last)


def silver_status_message(passengers: int, airports: int, bookings: int) -> str:
    """The text a successful silver run reports."""
    return (f"Silver OK — passengers: {passengers}, airports: {airports}, "
            f"bookings: {bookings}")
