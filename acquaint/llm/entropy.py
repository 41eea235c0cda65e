"""Shannon entropy of a window that slides over a string, in built-in functions alone."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    expr,
    least,
    length,
    lit,
    overlay,
    position,
    repeat,
    split,
    struct,
    substr,
    transform,
    when,
)

from acquaint.functions.arrays import eval_once

# A count is kept as the ASCII character with that code.
MAX_WINDOW = 127
# Sums are kept in whole billionths of a bit, so that no rounding error builds up along a string.
UNITS_PER_BIT = 10**9


def max_window_entropy(string: Column, alphabet: str, window: int) -> Column:
    """The highest entropy, in bits per character, of any ``window`` characters in a row.

    The string must consist of characters of ``alphabet``; the result is null if it is shorter than
    the window.

    A window's entropy is log2(w) - sum(c * log2(c)) / w over the counts c of its characters. Each
    step changes two counts, of the character that leaves and the one that enters, and corrects the
    sum for those two. So a step's cost doesn't depend on the window.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"the window must have 1 to {MAX_WINDOW} characters")
    terms = [0] + [
        round(UNITS_PER_BIT * c * math.log2(c)) for c in range(1, window + 1)
    ]
    term = expr(f"array({', '.join(f'{value}L' for value in terms)})")

    def state(counts: Column, total: Column, lowest: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), lowest.alias("lowest")
        )

    def recount(before: Column, place: Column, change: int) -> Column:
        count = F.ascii(substr(before["counts"], place, lit(1)))
        counts = overlay(before["counts"], F.char(count + change), place, 1)
        return state(
            counts,
            before["total"] - term[count] + term[count + change],
            before["lowest"],
        )

    def slide(places: Column) -> Column:
        def step(before: Column, at: Column) -> Column:
            def remember(after: Column) -> Column:
                lowest = when(at + 1 >= window, least(after["lowest"], after["total"]))
                return state(after["counts"], after["total"], lowest)

            left = when(
                at >= window, recount(before, places[at - window], -1)
            ).otherwise(before)
            return eval_once(
                eval_once(left, lambda rest: recount(rest, places[at], 1)), remember
            )

        zeros = repeat(F.char(lit(0)), len(alphabet))
        start = state(zeros, lit(0).cast("bigint"), lit(None).cast("bigint"))
        return aggregate(transform(places, lambda _, at: at), start, step)["lowest"]

    places = transform(split(string, ""), lambda char: position(char, lit(alphabet)))
    lowest = when(length(string) >= window, eval_once(places, slide))
    return math.log2(window) - lowest / (UNITS_PER_BIT * window)
