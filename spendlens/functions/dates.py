"""Parse date strings in mixed formats.

A regex detects the format, then the parts are reordered as year-month-day and cast to a date.
No date formatter is used, so results do not depend on the session time zone or parser policy.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class DateFormat(NamedTuple):
    """A date format defined by its regex, separator and maximum length."""

    pattern: str
    separator: str
    max_length: int

    def fits(self, text: Column) -> Column:
        """Check whether the entire string matches. Two cheap prechecks skip the regex for most non-matches."""
        return (
            (F.octet_length(text) <= self.max_length)
            & text.contains(self.separator)
            & text.rlike(self.pattern)
        )

    def parts(self, text: Column) -> tuple[Column, Column, Column]:
        """Split a matching string into its three date parts, in input order."""
        middle = F.substring_index(
            F.substring_index(text, self.separator, 2), self.separator, -1
        )
        return (
            F.substring_index(text, self.separator, 1),
            middle,
            F.substring_index(text, self.separator, -1),
        )


# English month abbreviations, and the Spanish ones that differ from them.
ENGLISH_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
SPANISH_MONTHS = {"Ene": "Jan", "Abr": "Apr", "Ago": "Aug", "Dic": "Dec"}

# Formats parsed during cleaning: 2024-03-05, 5/3/2024 (always day first) and 05/Abr/2024.
ISO_FORMAT = DateFormat(r"^(?!0000)\d{4}-\d\d?-\d\d?\z", "-", 10)
NUMERIC_FORMAT = DateFormat(r"^\d\d?/\d\d?/(?!0000)\d{4}\z", "/", 10)
MONTH_NAME_FORMAT = DateFormat(r"^\d\d?/[A-Za-z]{3}/(?!0000)\d{4}\z", "/", 11)
LONG_FORMATS = {
    "iso": ISO_FORMAT,
    "numeric": NUMERIC_FORMAT,
    "named": MONTH_NAME_FORMAT,
}

# Formats parsed during profiling: 1-Jun-24 and 7/3/24.
SHORT_MONTH_NAME_FORMAT = DateFormat(r"^\d\d?-[A-Za-z]{3}-\d\d\z", "-", 9)
SHORT_NUMERIC_FORMAT = DateFormat(r"^\d\d?/\d\d?/\d\d\z", "/", 8)

_SECONDS_PER_DAY = 86_400


def english_months(text: Column, mapping: Mapping[str, str] = SPANISH_MONTHS) -> Column:
    """Translate localized month abbreviations to English. Matching is case-sensitive."""
    for localized, english in mapping.items():
        text = F.replace(text, F.lit(localized), F.lit(english))
    return text


def to_date(text: Column, formats: Sequence[str] = tuple(LONG_FORMATS)) -> Column:
    """Parse the entire string as a date with a four-digit year, or return null if it is invalid."""
    day, month, year = NUMERIC_FORMAT.parts(text)
    iso_by_format = {
        "iso": text,
        "numeric": F.concat_ws("-", year, month, day),
        "named": F.concat_ws("-", year, _month_number(english_months(month)), day),
    }
    candidates = [
        F.when(LONG_FORMATS[name].fits(text), iso_by_format[name]) for name in formats
    ]
    return F.coalesce(*candidates).try_cast("date")


def detect_date_format(text: Column) -> Column:
    """Return the string's ``LONG_FORMATS`` key. Assumes that ``to_date`` can parse it."""
    _, month, _ = NUMERIC_FORMAT.parts(text)
    # Digits sort before letters.
    return (
        F.when(text.contains(ISO_FORMAT.separator), "iso")
        .when(month < "A", "numeric")
        .otherwise("named")
    )


def to_month_first_date(text: Column) -> Column:
    """Parse a numeric date as month/day/year, so ``5/3/2024`` is May 3."""
    month, day, year = NUMERIC_FORMAT.parts(text)
    return F.when(
        NUMERIC_FORMAT.fits(text), F.concat_ws("-", year, month, day)
    ).try_cast("date")


def to_short_date(text: Column, century_start: int = 1970) -> Column:
    """Parse the entire string as a date with a two-digit year, in the 100 years starting at ``century_start``."""
    year = (
        F.pmod(F.substring(text, -2, 2).try_cast("int") - century_start, F.lit(100))
        + century_start
    )
    named_day, month_name, _ = SHORT_MONTH_NAME_FORMAT.parts(text)
    day, month, _ = SHORT_NUMERIC_FORMAT.parts(text)
    return (
        F.when(
            SHORT_MONTH_NAME_FORMAT.fits(text),
            F.concat_ws("-", year, _month_number(month_name), named_day),
        )
        .when(SHORT_NUMERIC_FORMAT.fits(text), F.concat_ws("-", year, month, day))
        .try_cast("date")
    )


def quarter_of_month(month: Column) -> Column:
    """Return the quarter for a month number. There is no range check, so month 13 gives an invalid quarter."""
    return F.ceil(month / 3).cast("int")


def quarter_end(date: Column) -> Column:
    """Return the last day of the date's calendar quarter."""
    return F.last_day(F.add_months(F.trunc(date, "quarter"), 2))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def _month_number(abbreviation: Column) -> Column:
    """Return the month number (1-12). An unknown abbreviation gives 0, which makes the date invalid."""
    return F.find_in_set(F.upper(abbreviation), F.lit(ENGLISH_MONTHS))
