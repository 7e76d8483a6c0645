"""Small reference tables that become part of a query's expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row


def lookup_rows(df: DataFrame) -> list[Row]:
    """The rows of a table of settings, such as labels, rules or advice, each of which becomes an expression.

    Tables that grow with the data, such as cities, are joined instead.
    """
    return df.collect()
