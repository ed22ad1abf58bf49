"""Lenient parsers for raw export text.

Raw exports hold every value as text. These helpers turn that text into
typed values without ever failing a job: anything that does not parse
becomes NULL, so the cleaners can reject the row and carry on. All of them
are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number that uses a dot as separator: optional sign, digits,
# optional fraction. No exponent, no thousands separator, no NaN or infinity.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# An ISO calendar date written as yyyy-mm-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def ascii_trim(c: Column) -> Column:
    """Strip leading and trailing ASCII spaces only (not tabs or no-break spaces)."""
    return F.trim(c, F.lit(" "))


def is_decimal_text(c: Column) -> Column:
    """True when the trimmed text is a dot-decimal number; NULL stays NULL."""
    return ascii_trim(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: Column, precision: int = 38, scale: int = 10) -> Column:
    """Exact decimal value of dot-decimal text, else NULL."""
    t = ascii_trim(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def parse_double(c: Column) -> Column:
    """Double value of dot-decimal text, else NULL ('NaN', '1234,56', words).

    Text whose value exceeds the range of a double is NULL too, not infinity.
    """
    t = ascii_trim(c)
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_whole_number(c: Column) -> Column:
    """Integer part of a dot-decimal number, truncated toward zero.

    '2010.0' gives 2010, '2010.7' gives 2010, 'n/a' and out-of-range values
    give NULL.
    """
    t = ascii_trim(c)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]*)", 1)
    digits = F.when(whole.rlike("[0-9]"), whole).otherwise("0")
    return F.when(t.rlike(DECIMAL_PATTERN), digits.try_cast("int"))


def parse_iso_date(c: Column) -> Column:
    """Date from strict ISO yyyy-mm-dd text that names a real day, else NULL.

    '31/12/2023' and '2023-02-30' give NULL.
    """
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def is_iso_date_text(c: Column) -> Column:
    return parse_iso_date(c).isNotNull()


def initcap_on_spaces(c: Column) -> Column:
    """Lower-case the text, then upper-case its first character and every
    character that follows an ASCII space. Hyphens do not start a word.

    Spark's built-in ``initcap`` already splits on spaces only.
    """
    return F.initcap(c)
