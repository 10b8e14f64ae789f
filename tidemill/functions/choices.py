"""Conditional (CASE WHEN) expressions for value mapping, bucketing and validation rules."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Return the value of the first matching ``(condition, value)`` case, or null if none match."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(None) if expr is None else expr


def map_value(value: Column, mapping: Mapping, default: object = None) -> Column:
    """Look up ``value`` in a small static mapping, returning ``default`` if null or unmapped."""
    return first_match(
        (value == key, result) for key, result in mapping.items()
    ).otherwise(default)


def bucketize(value: Column, lower_bounds: Mapping[str, float], default: str) -> Column:
    """Return the label with the highest lower bound at or below ``value``, else ``default``."""
    labels_desc = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    cases = ((value >= lower_bounds[label], label) for label in labels_desc)
    return first_match(cases).otherwise(default)


def failed_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return the names of the failed rules, in order. A rule that evaluates to null fails."""
    names = [F.when(condition, "").otherwise(name) for name, condition in rules.items()]
    return F.array_remove(F.array(*names), "")
