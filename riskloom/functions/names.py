"""Expressions for column names and category values that come from the data."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

NULL_CATEGORY = "nan"


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, even with dots, spaces or backticks."""
    return col(quote_identifier(name))


def category_text(name: str) -> Column:
    """Cast a column to string labels for reports, replacing null with ``nan``."""
    return coalesce(column(name).cast("string"), lit(NULL_CATEGORY))
