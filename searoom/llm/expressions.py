"""Column expression helpers for text operators, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    least,
    lit,
    sequence,
    size,
    sqrt,
    transform,
    when,
)

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def sum_over_range(
    start: Column, stop: Column, term: Callable[[Column], Column]
) -> Column:
    """Sum ``term(i)`` from ``start`` (inclusive) to ``stop`` (exclusive) as a double."""
    total = aggregate(sequence(start, stop - 1), lit(0.0), lambda acc, i: acc + term(i))
    return when(start < stop, total).otherwise(0.0)


def running_totals(values: Column) -> Column:
    """Return the prefix sums of a non-empty integer array.

    Appending one element at a time takes quadratic time, so this uses square root decomposition:
    each prefix sum adds up full blocks of about sqrt(n) elements and one partial block.
    """

    def compute_prefix_sums(items: Column) -> Column:
        block_size = ceil(sqrt(size(items))).cast("int")

        def sum_slice(start: Column, stop: Column) -> Column:
            return sum_over_range(start, least(stop, size(items)), lambda i: items[i])

        def sum_prefix(index: Column, sums: Column) -> Column:
            block = (index / block_size).cast("int")
            full_blocks_sum = sum_over_range(lit(0), block, lambda i: sums[i])
            return (full_blocks_sum + sum_slice(block * block_size, index + 1)).cast(
                "int"
            )

        block_sums = transform(
            sequence(lit(0), block_size),
            lambda block: sum_slice(block * block_size, (block + 1) * block_size),
        )
        return let(
            block_sums, lambda sums: transform(items, lambda _, i: sum_prefix(i, sums))
        )

    return let(values, compute_prefix_sums)
