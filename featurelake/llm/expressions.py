"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once a row, however often ``body``
    uses it. Without this, a function over an array would compute what it
    refers to again for each element."""
    return F.transform(F.array(value), body)[0]
