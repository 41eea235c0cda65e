"""Building blocks for expressions that work through an array within one row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    length,
    lit,
    sequence,
    size,
    transform,
    zeroifnull,
)


def eval_once(costly: Column, use: Callable[[Column], Column]) -> Column:
    """``use(costly)``, with ``costly`` as a lambda's argument so that it is computed only once."""
    return transform(array(costly), lambda value: use(value))[0]


def array_sum(numbers: Column) -> Column:
    """The sum of an array of whole numbers, as a ``bigint``."""
    return aggregate(
        numbers, lit(0).cast("bigint"), lambda total, number: total + number
    )


def prefix_sums(numbers: Column) -> Column:
    """The running totals of an array.

    Appending to an array copies it, which would take quadratic time. Instead each of log2(n)
    passes adds to every element the one that lies 1, 2, 4, ... places before it.
    """

    def add_earlier(sums: Column, reach: Column) -> Column:
        return transform(sums, lambda own, at: own + zeroifnull(get(sums, at - reach)))

    def scan(values: Column) -> Column:
        passes = sequence(lit(0), length(F.bin(size(values))) - 1)
        reaches = transform(passes, lambda number: F.pow(2, number).cast("int"))
        return aggregate(reaches, values, add_earlier)

    return eval_once(numbers, scan)
