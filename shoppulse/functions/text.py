"""Text cleaning for amounts, counts, phones and search keywords."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seven asterisks replace the first seven characters of a phone number.
PHONE_MASK = "*******"

_PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
_PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
# Characters that separate search terms: space, tab, LF, CR, FF and VT.
_TERM_SEPARATORS = "[ \\t\\n\\r\\f\\u000B]+"


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def plain_decimal(text: Column, precision: int = 16, scale: int = 2) -> Column:
    """DECIMAL(precision, scale) when the trimmed text is a plain signed
    decimal (rounded half up), else null: '', 'abc' and '1,234.50' give null."""
    t = _trimmed(text)
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def plain_integer(text: Column) -> Column:
    """BIGINT when the trimmed text is an integer, else null."""
    t = _trimmed(text)
    return F.when(t.rlike(_PLAIN_INTEGER), t.try_cast("bigint"))


def mask_phone(tel: Column) -> Column:
    """Seven asterisks, then the text from the eighth character on; null stays null."""
    return F.when(tel.isNotNull(), F.concat(F.lit(PHONE_MASK), F.substring(tel, 8, 1 << 30)))


def lower_each(text: Column) -> Column:
    """Every character lower-cased on its own: a capital sigma gives the same
    letter wherever it stands in a word."""
    return F.lower(F.translate(text, "Σ", "σ"))


def search_terms(keyword: Column) -> Column:
    """Lower-cased terms of a keyword; an empty array for null or blank text."""
    parts = F.split(lower_each(F.coalesce(keyword, F.lit(""))), _TERM_SEPARATORS)
    return F.filter(parts, lambda t: t != "")


def contains_all(text: Column, terms: Column) -> Column:
    """True when lower(text) contains every term literally; any text,
    null included, matches an empty term list."""
    lowered = lower_each(text)
    return (F.size(terms) == 0) | F.coalesce(
        F.forall(terms, lambda t: F.instr(lowered, t) > 0), F.lit(False))
