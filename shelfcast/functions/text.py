"""Cleaning and strict parsing of manually entered text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with Unicode's White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))
_NUMBER_PATTERN = r"\A[+-]?[0-9]++(\.[0-9]++)?\z"
_EXCESS_DECIMALS_PATTERN = r"(?<=\.[0-9]{6})0*+[1-9][0-9]*"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip(column: str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(column, F.lit(WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def is_null_or_not_in(text: Column, allowed: Iterable[str]) -> Column:
    """Check whether ``text`` is null or not an exact match for any allowed value."""
    return F.coalesce(~text.isin(*allowed), F.lit(True))


def contains_any(column: str, phrases: Iterable[str]) -> Column:
    """Check whether the text contains any of the phrases as a literal substring."""
    escaped = (phrase.replace("\\", "\\\\").replace("'", "\\'") for phrase in phrases)
    return F.expr(
        " OR ".join(f"contains(`{column}`, '{phrase}')" for phrase in escaped)
    )


def format_count(column: str, noun: str) -> Column:
    """Format a count with a singular or plural noun, such as "1 unit" or "1,200 units"."""
    return F.format_string(
        f"%,d {noun}%s", column, F.when(F.col(column) == 1, "").otherwise("s")
    )


def parse_number(column: str) -> Column:
    """Parse a number below 10^11 in plain notation as a decimal; return null for anything else.

    Non-zero digits beyond the sixth decimal place collapse to a single 1, so the result compares
    and rounds to cents exactly as the input does, regardless of its length.
    """
    text = F.trim(column)
    shortened = F.regexp_replace(text, _EXCESS_DECIMALS_PATTERN, "1")
    return F.when(text.rlike(_NUMBER_PATTERN), shortened.try_cast("decimal(18,7)"))


def parse_iso_date(column: str) -> Column:
    """Parse a valid date in strict YYYY-MM-DD format; return null for anything else."""
    text = F.col(column)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def concat_ordered(
    text: Column, order_by: Iterable[Column | str], separator: str
) -> Column:
    """Concatenate a small group's non-null strings in ascending ``order_by``; null if none."""
    entries = F.collect_list(
        F.when(text.isNotNull(), F.struct(*order_by, text.alias("_text")))
    )
    return F.when(
        F.size(entries) > 0, F.array_join(F.sort_array(entries)["_text"], separator)
    )
