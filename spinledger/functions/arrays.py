"""Column expressions for array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_repeat,
    array_size,
    call_function,
    ceil,
    coalesce,
    flatten,
    forall,
    lit,
    sequence,
    sort_array,
    sqrt,
    transform,
)


def array_size_or_zero(array: Column | str) -> Column:
    return coalesce(array_size(array), lit(0))


def array_sum(array: Column) -> Column:
    """Sum the non-null elements as a long, returning 0 for a null or empty array."""
    zero = lit(0).cast("long")
    return coalesce(
        aggregate(array, zero, lambda acc, x: acc + coalesce(x, zero)), zero
    )


def sorted_distinct_values(array: Column) -> Column:
    """Return the distinct non-null elements in ascending order."""
    return sort_array(array_distinct(array_compact(array)))


def chunk_count(array: Column | str, chunk_size: int) -> Column:
    return ceil(array_size(array) / chunk_size).cast("int")


def split_into_chunks(array: Column | str, chunk_size: int) -> Column:
    """Split an array into chunks of `chunk_size`. The last may be shorter, and an empty array yields no chunks."""
    placeholders = array_repeat(lit(0), chunk_count(array, chunk_size))
    return transform(
        placeholders, lambda _, i: F.slice(array, i * chunk_size + 1, chunk_size)
    )


def greatest_common_divisor(values: Column) -> Column:
    """Return the greatest common divisor of a non-empty array of positive integers."""
    min_value = array_min(values)
    candidates = sequence(lit(1).cast("long"), ceil(sqrt(min_value)))
    small_divisors = F.filter(candidates, lambda divisor: min_value % divisor == 0)
    divisors = flatten(
        transform(
            small_divisors,
            lambda divisor: F.array(divisor, integer_divide(min_value, divisor)),
        )
    )
    return array_max(
        F.filter(
            divisors, lambda divisor: forall(values, lambda value: value % divisor == 0)
        )
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, lit(divisor))
