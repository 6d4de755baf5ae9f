"""Helpers that extend Spark's array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    get,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    sort_array,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Without this binding, an expression referenced inside an array lambda is re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def array_sum(values: Column) -> Column:
    """Return the sum of an array's non-null values as a double."""
    return aggregate(array_compact(values), lit(0.0), lambda acc, x: acc + x)


def element_counts(items: Column) -> Column:
    """Return a map from each distinct array element to its number of occurrences."""

    def run_length_encode(sorted_items: Column) -> Column:
        run_ends = transform(
            sorted_items,
            lambda item, i: when(~item.eqNullSafe(get(sorted_items, i + 1)), i + 1),
        )
        run_lengths = let(
            array_compact(run_ends),
            lambda ends: transform(
                ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(0))
            ),
        )
        return map_from_arrays(array_distinct(sorted_items), run_lengths)

    return let(sort_array(items), run_length_encode)


def elements_at(items: Column, positions: Column) -> Column:
    """Return the elements of ``items`` at the given zero-based positions."""
    return let(items, lambda arr: transform(positions, lambda position: arr[position]))


def sparse_dot(left: Column, right: Column) -> Column:
    """Return the dot product of two sparse vectors, each a map from dimension to weight."""
    return array_sum(map_values(map_zip_with(left, right, lambda _, a, b: a * b)))
