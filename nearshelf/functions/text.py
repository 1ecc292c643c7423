"""Strict string parsers that return null for malformed input that Spark's casts would coerce."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nearshelf.functions.numbers import as_column, is_finite

INTEGER = r"[+-]?[0-9]++"
DECIMAL = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
PLAIN_FIELD = r'[^",]*+'
CSV_FIELD = f"(?>{QUOTED_FIELD}|{PLAIN_FIELD})"


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def as_integer(text: Column) -> Column:
    """Parse an optional sign followed by ASCII digits as a 64-bit integer."""
    return F.when(matches(text, INTEGER), text.try_cast("long"))


def as_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, allowing a sign, an exponent and surrounding spaces."""
    number = text.try_cast("double")
    return F.when(matches(text, DECIMAL) & is_finite(number), number)


def unquote_field(field: Column) -> Column:
    """Parse one CSV field, which must either have no quotes or commas, or be fully quoted with inner quotes doubled."""
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(~field.contains('"') & ~field.contains(","), field).when(
        matches(field, QUOTED_FIELD), F.replace(content, F.lit('""'), F.lit('"'))
    )


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes in a path, preserving literal plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def release_year(title: Column | str) -> Column:
    """Extract the last four-digit year in parentheses, as in ``Name (1999)``."""
    years = F.regexp_extract_all(title, F.lit(r"\(([0-9]{4})\)"), 1)
    return F.try_element_at(years, F.lit(-1)).cast("long")
