"""Helpers for struct and array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    flatten,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)


def struct_of(**fields: Column) -> Column:
    """Build a struct from the given named fields."""
    return struct(*(column.alias(name) for name, column in fields.items()))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it."""
    return transform(array(value), body)[0]


def pairwise(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Apply `combine` to each pair of adjacent elements in a non-empty array."""
    num_pairs = size(items) - 1
    return zip_with(F.slice(items, 1, num_pairs), F.slice(items, 2, num_pairs), combine)


def concat_in_order(order_col: str, array_col: str) -> Column:
    """Concatenate a group's arrays, ordered by `order_col`."""
    return flatten(sort_array(collect_list(struct(order_col, array_col)))[array_col])
