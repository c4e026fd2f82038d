"""Typed values from statement text: amounts, booking dates, months, money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kontobook.functions.text import is_missing, strip_unicode
from kontobook.schema import MONEY

# A plain decimal number: optional sign, digits with at most one '.', at least
# one digit, optional exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_VANISHING = r"[eE]-0*[1-9][0-9]{4,}\z"

# day.month.year with a 1-2 digit day and month and a 4-digit year.
_DAY_MONTH_YEAR = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z"

DATE_OK = "ok"
DATE_MISSING = "missing"
DATE_MALFORMED = "malformed"


def amount_cleaned(raw: Column) -> Column:
    """Amount text with edge white space and every comma removed.

    A comma is always a thousands mark, so '12,50' reads as 1250.
    """
    return F.replace(strip_unicode(raw), F.lit(","), F.lit(""))


def amount_value(raw: Column) -> Column:
    """The amount in cents, rounded half away from zero; null when unreadable.

    Missing markers, junk such as '(5.00)', '5.00-', '1_000' or 'inf', and
    values beyond 16 integer digits give null. An exponent below -9999 makes any
    amount 0; it isn't worked out, which would take very long.
    """
    cleaned = amount_cleaned(raw)
    value = F.when(cleaned.rlike(_VANISHING), F.lit(0).cast(MONEY)).otherwise(cleaned.try_cast(MONEY))
    return F.when(~is_missing(raw) & cleaned.rlike(_NUMBER), value)


def parse_amount(raw: Column) -> Column:
    """Amount as decimal(18,2); anything unreadable is 0."""
    return F.coalesce(amount_value(raw), F.lit(0).cast(MONEY))


def amount_parsed(raw: Column) -> Column:
    return amount_value(raw).isNotNull()


def date_value(raw: Column) -> Column:
    """Booking date from 'd.M.yyyy' text that names a real calendar day, else null."""
    return F.when(raw.rlike(_DAY_MONTH_YEAR), F.try_to_date(raw, "d.M.yyyy"))


def date_status(raw: Column) -> Column:
    """'ok', 'missing' (null or a missing marker) or 'malformed'."""
    return (
        F.when(is_missing(raw), F.lit(DATE_MISSING))
        .when(date_value(raw).isNotNull(), F.lit(DATE_OK))
        .otherwise(F.lit(DATE_MALFORMED))
    )


def month_of(d: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(d, "month")


def month_label(m: Column) -> Column:
    """'yyyy-MM' label of a month."""
    return F.date_format(m, "yyyy-MM")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def round_half_even(x: Column, places: int) -> Column:
    """Round a double half to even at ``places`` decimals, as x*10^d, rint, /10^d."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def share_pct(part: Column, whole: Column, places: int = 1) -> Column:
    """part / whole * 100 as a double rounded half to even; 0 unless whole > 0."""
    ratio = part.cast("double") / whole.cast("double") * F.lit(100.0)
    return F.when(whole > 0, round_half_even(ratio, places)).otherwise(F.lit(0.0))


def rate_pct(part: Column, whole: Column) -> Column:
    """part / whole * 100 as an unrounded double; 0 unless whole > 0."""
    return F.when(whole > 0, part.cast("double") / whole.cast("double") * F.lit(100.0)).otherwise(
        F.lit(0.0)
    )


def euro_text(x: Column) -> Column:
    """'€1,234.50': euro sign, thousands marks, two decimals (sign kept)."""
    return F.concat(F.lit("€"), F.format_number(x, 2))


def signed_euro_text(x: Column) -> Column:
    """'€+20.00' or '€-5.00': euro sign, explicit sign ('+' for zero), magnitude."""
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.concat(F.lit("€"), sign, F.format_number(F.abs(x), 2))
