"""Scalar column expressions: parsing, money, elapsed days, labels and formatting.

Each function returns a ``Column`` built from ``pyspark.sql.functions`` only, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice time formats of the raw export: month/day/year as typed by hand, and ISO.
EXPORT_TIME_FORMATS = ("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss")

# Segment names by cluster number (rising spend).
SEGMENT_NAMES = ("Casual", "Loyal", "VIP")

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_invoice_date(c: str | Column, formats=EXPORT_TIME_FORMATS) -> Column:
    """Text to ``timestamp_ntz`` trying each format in turn; blanks around are ignored.

    Text in no format, and impossible dates such as 30 February, give null.
    """
    text = F.trim(_col(c))
    parsed = [
        F.when(F.try_to_timestamp(text, F.lit(fmt)).isNotNull(),
               F.to_timestamp_ntz(text, F.lit(fmt)))
        for fmt in formats
    ]
    return F.coalesce(*parsed)


def integer_text(c: str | Column) -> Column:
    """Integer text to bigint; blanks around are ignored, anything else is null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def decimal_text(c: str | Column) -> Column:
    """Plain decimal text (no exponent, no currency sign, no comma) to double."""
    text = F.trim(_col(c))
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def number_text(c: str | Column) -> Column:
    """Decimal text, optionally with an exponent, to double."""
    text = F.trim(_col(c))
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def line_amount(quantity: str | Column = "quantity", unitprice: str | Column = "unitprice") -> Column:
    """Exact quantity times price as a decimal, so that sums do not depend on row order."""
    return _col(quantity).cast("decimal(20,0)") * _col(unitprice).cast("decimal(18,6)")


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    The day field of the zone-free interval ``end - start``, so the session time
    zone and daylight-saving changes play no part.
    """
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("bigint")


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` as decimal(20,0), without any time zone."""
    span = _col(end) - _col(start)
    whole = (F.extract(F.lit("DAY"), span).cast("decimal(20,0)") * 86_400_000_000
             + F.extract(F.lit("HOUR"), span).cast("decimal(20,0)") * 3_600_000_000
             + F.extract(F.lit("MINUTE"), span).cast("decimal(20,0)") * 60_000_000)
    return (whole + F.extract(F.lit("SECOND"), span) * 1_000_000).cast("decimal(20,0)")


def add_micros(ts: str | Column, micros: Column) -> Column:
    """``ts`` plus a whole number of microseconds (given as a decimal), without any time zone."""
    seconds = (micros.cast("decimal(26,0)") / 1_000_000).cast("decimal(20,6)")
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def segment_label(cluster: str | Column, names=SEGMENT_NAMES) -> Column:
    """Cluster number to segment name; a number without a name gives 'Unknown'."""
    lookup = F.create_map(*[x for i, name in enumerate(names) for x in (F.lit(i), F.lit(name))])
    return F.coalesce(F.try_element_at(lookup, _col(cluster).cast("int")), F.lit("Unknown"))


def format_spend(prediction: str | Column) -> Column:
    """Predicted spend as text: rounded half to even at two places, no exponent, then '£'.

    1400.2 gives '1400.2£', 1.015 (stored as 1.01499...) gives '1.01£' and a whole
    value keeps one decimal place, as in '12.0£'.
    """
    rounded = F.rint(_col(prediction) * 100) / 100
    # Through a decimal so that large values print without an exponent; then
    # drop trailing zeros but keep one digit after the point.
    text = rounded.cast("decimal(38,2)").cast("string")
    text = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    text = F.regexp_replace(text, r"\.$", ".0")
    return F.concat(text, F.lit("£"))
