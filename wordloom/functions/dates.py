"""Day-first date parsing as one Spark SQL expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names and their three-letter abbreviations, January first.
MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

# Day (1-2 digits, optional ordinal suffix), month (1-2 digits or an English
# name or abbreviation, optional '.'), 4-digit year; separated by spaces, '/',
# '.', '-' or ', '.
_SEP = r"(?: +|/|\.|-|, )"
DAY_FIRST_PATTERN = rf"(?i)^(\d{{1,2}})(?:st|nd|rd|th)?{_SEP}(\d{{1,2}}|[a-z]+)\.?{_SEP}(\d{{4}})$"


def _month_number(token: Column) -> Column:
    numbers: dict[str, int] = {}
    for i, name in enumerate(MONTHS, start=1):
        numbers[name] = i
        numbers[name[:3]] = i
    names = F.create_map(*[F.lit(x) for key, value in numbers.items() for x in (key, value)])
    lowered = F.lower(token)
    return F.when(token.rlike(r"^\d{1,2}$"), token.cast("int")).otherwise(F.element_at(names, lowered))


def parse_day_first(text: Column) -> Column:
    """Read day, month, year text as a date; NULL for any other text and for
    calendar-invalid dates. Leading and trailing white space is ignored."""
    value = F.regexp_replace(text, r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$", "")
    day = F.regexp_extract(value, DAY_FIRST_PATTERN, 1)
    month = _month_number(F.regexp_extract(value, DAY_FIRST_PATTERN, 2))
    year = F.regexp_extract(value, DAY_FIRST_PATTERN, 3)
    iso = F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    return F.when(value.rlike(DAY_FIRST_PATTERN) & month.isNotNull(), F.try_to_date(iso, "yyyy-MM-dd"))
