"""Column expressions that split and type the fields of CSV text lines.

Splitting, unquoting and typing run as built-in Spark SQL expressions (regular expressions and
higher-order functions on arrays), so parsing stays inside whole-stage code generation with no
Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens read as a missing value, compared after trimming and unquoting.
NULL_TOKENS = ("", "NA", "N/A", "NaN")

# A comma followed by an even number of double quotes up to the end of the line lies outside
# any quoted field.
_FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# Whole numbers, decimal numbers (with an optional exponent) and wall-clock timestamps.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
FLOAT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"


def strip_cr(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def raw_fields(line: Column) -> Column:
    """The line split on commas outside double quotes, fields still quoted and padded.

    Lines without a double quote (nearly all) take a plain split; only quoted lines pay for the
    quote-aware regular expression.
    """
    return F.when(line.contains('"'), F.split(line, _FIELD_SEPARATOR, -1)).otherwise(F.split(line, ",", -1))


def clean_field(field: Column) -> Column:
    """Trim, remove enclosing double quotes (a doubled quote inside is one quote), trim again."""
    t = F.trim(field)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))
    return F.trim(F.when(quoted, inner).otherwise(t))


def split_fields(line: Column) -> Column:
    """Array of the line's cleaned fields (used for headers, one row per file)."""
    return F.transform(raw_fields(line), clean_field)


def null_token(value: Column) -> Column:
    """NULL when the field is one of the missing-value tokens, else the field."""
    return F.when(value.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def typed_value(raw: Column, spark_type: str) -> tuple[Column, Column]:
    """``(value, ok)`` for a raw text field: the typed value and whether the text parsed.

    ``bigint`` accepts decimals and rounds them half to even (``1.0`` is 1); ``double`` accepts
    decimal and exponent notation; ``timestamp_ntz`` accepts ``yyyy-MM-dd HH:mm:ss`` with an
    optional fraction and keeps the wall clock. A NULL field is NULL and parses.
    """
    if spark_type == "string":
        return raw, F.lit(True)
    if spark_type == "bigint":
        dec = F.when(raw.rlike(DECIMAL_TEXT), raw).try_cast("decimal(38,9)")
        value = F.bround(dec, 0).try_cast("bigint")
    elif spark_type == "double":
        value = F.when(raw.rlike(FLOAT_TEXT), raw).try_cast("double")
    elif spark_type == "timestamp_ntz":
        value = F.when(raw.rlike(TIMESTAMP_TEXT), raw).try_cast("timestamp_ntz")
    else:
        raise ValueError(f"unsupported CSV column type {spark_type}")
    return value, raw.isNull() | value.isNotNull()


def infer_kind(values_present: Column, all_integer: Column, all_decimal: Column) -> Column:
    """Inferred type name from per-column flags: bigint, else double, else string; no value: double."""
    return (
        F.when(values_present == 0, F.lit("double"))
        .when(all_integer, F.lit("bigint"))
        .when(all_decimal, F.lit("double"))
        .otherwise(F.lit("string"))
    )
