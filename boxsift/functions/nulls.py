"""Null-handling helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a condition that is true when all ``columns`` are non-null."""
    return reduce(lambda acc, name: acc & col(name).isNotNull(), columns, lit(True))


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))
