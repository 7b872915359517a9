"""Expressions that split a CSV line into fields and parse them as typed values.

Spark's built-in CSV reader assumes one column order for all files and silently repairs unclosed
quotes. Branch exports differ in column order and their malformed lines must be tracked, so
lines are read as text and split with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from riskloom.functions.numbers import finite

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+'
_QUOTED_FIELD = rf'(?s)^"({_QUOTED_CONTENT})"(.*)'
_INTEGER = r"^[+-]?\d++\z"
_DECIMAL = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def _unquote(field: Column) -> Column:
    content = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into untrimmed fields, or return null if it has an unclosed quote.

    A field is quoted if it starts with a double quote; embedded quotes are escaped by doubling.
    """
    terminated_line = concat(line, lit(","))
    raw_fields = regexp_extract_all(terminated_line, lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"^(?:{_FIELD},)*+\z"), transform(raw_fields, _unquote)
    )


def nullify_tokens(field: Column) -> Column:
    return when(~field.isin(*NULL_TOKENS), field)


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed integer. Return null if malformed or out of range for the type."""
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation as a double. Return null if malformed or non-finite."""
    return when(text.rlike(_DECIMAL), finite(text.try_cast("double")))
