"""Column expressions shared by the operators; all run inside the JVM."""

from basketlens.functions.columns import (
    elapsed_days,
    format_spend,
    integer_text,
    line_amount,
    number_text,
    parse_invoice_date,
    segment_label,
)

__all__ = [
    "elapsed_days",
    "format_spend",
    "integer_text",
    "line_amount",
    "number_text",
    "parse_invoice_date",
    "segment_label",
]
