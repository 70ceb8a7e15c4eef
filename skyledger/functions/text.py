"""String cleaning and normalization."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps accented Latin capitals to base letters, including some with no Unicode decomposition.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x180))
    if letter.isupper()
} | {"Ø": "O", "Đ": "D", "Ł": "L"}


def is_blank(text: Column) -> Column:
    """Return whether a string is empty or all spaces. Tabs and no-break spaces are not blank."""
    return F.trim(text) == ""


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def normalize_id(text: Column) -> Column:
    """Trim and uppercase an identifier so that it matches across sources."""
    return F.upper(trim_to_null(text))


def match_key(text: Column, abbreviations: Mapping[str, str]) -> Column:
    """Build a match key: uppercase, strip accents and punctuation, and apply ``abbreviations``."""
    unaccented = F.translate(
        F.upper(text),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    normalized = F.regexp_replace(
        F.regexp_replace(unaccented, "[.']", ""), r"[^\p{L}\p{N}]+", " "
    )
    for long_form, short_form in abbreviations.items():
        normalized = F.regexp_replace(normalized, rf"\b{long_form}\b", short_form)
    return trim_to_null(normalized)
