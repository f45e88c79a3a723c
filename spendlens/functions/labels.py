"""Missing-value checks, default values and normalization for text labels."""

from collections.abc import Sequence
from itertools import zip_longest
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults applied during cleaning for a missing cost center, expense type or approver.
UNKNOWN_COST_CENTER = "9999-Desconocido"
UNCLASSIFIED = "Sin Clasificar"
AWAITING_APPROVAL = "Pendiente de Aprobación"

# Sentinel values that the source system uses for expenses awaiting approval.
PENDING_MARKERS = ("Pending",)

# Name normalization maps Spanish accented letters to ASCII and strips spaces, punctuation and combining accents.
_ACCENTED = "áéíóúüñ"
_UNACCENTED = "aeiouun"
_IGNORED_CHARS = ' .,"\u0301\u0303\u0308'


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces. Tabs and non-breaking spaces do not count as blank."""
    return text.isNull() | (F.trim(text) == "")


def is_null_or_in(text: Column, sentinels: Sequence[str]) -> Column:
    """Check whether the text is null or exactly matches a sentinel value."""
    return text.isNull() | text.isin(*sentinels)


def value_pattern(text: Column) -> Column:
    """Replace every ASCII digit with ``9`` and every ASCII letter with ``A``."""
    return F.translate(
        text, digits + ascii_letters, "9" * len(digits) + "A" * len(ascii_letters)
    )


def normalize_ascii_name(name: Column) -> Column:
    """Strip Spanish accents and normalize a name to lowercase ASCII letters and digits."""
    unaccented = F.translate(name, _ACCENTED + _ACCENTED.upper(), _UNACCENTED * 2)
    return F.lower(F.regexp_replace(unaccented, "[^A-Za-z0-9]+", ""))


def normalize_name(name: Column) -> Column:
    """Lowercase a name and strip accents, spaces and punctuation.

    Preserves non-Latin scripts and is cheap enough to run on every row.
    """
    # ``replace`` operates on raw bytes, whereas ``translate`` would decode every character.
    normalized = F.lower(name)
    for char, replacement in zip_longest(
        _ACCENTED + _IGNORED_CHARS, _UNACCENTED, fillvalue=""
    ):
        normalized = F.replace(normalized, F.lit(char), F.lit(replacement))
    return normalized
