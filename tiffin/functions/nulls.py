"""Null-handling helpers shared by the operators."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(*columns: str) -> Column:
    """Return whether all of the given columns are non-null."""
    return reduce(operator.and_, (col(column).isNotNull() for column in columns))
