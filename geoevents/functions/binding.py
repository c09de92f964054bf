"""Helpers that make Spark evaluate an expensive expression only once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns without letting downstream filters re-evaluate them.

    Predicate pushdown through a projection inlines every expression the filter references, which
    repeats the parsing. Filters on a generator's output cannot be pushed below it, while filters on
    the other columns are still pushed down to the scan.
    """
    passthrough_cols = [quoted(name) for name in rows.columns if name not in columns]
    computed = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select(*passthrough_cols, F.inline(F.array(computed)))


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"
