"""Small expression helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body) -> Column:
    """Evaluate `value` once and pass it to `body` as a lambda variable.

    A column expression used several times inside a larger expression would
    otherwise be evaluated at every use; binding it through a one-element
    array makes Spark compute it once per row.
    """
    return F.transform(F.array(value), body)[0]
