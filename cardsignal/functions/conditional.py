"""Conditional expressions and aggregates for computing many columns in a single table scan."""

from collections.abc import Mapping


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert a mapping of column name to expression into a list of aliased expressions."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def only_if(condition: str, value: str) -> str:
    """Build an expression that returns ``value`` if the condition is true, otherwise null."""
    return f"IF({condition}, {value}, NULL)"


def count_where(condition: str) -> str:
    """Build an aggregate that counts the rows matching the condition."""
    return f"count({only_if(condition, '1')})"


def sum_where(condition: str, value: str) -> str:
    """Build an aggregate that sums ``value`` over matching rows, giving 0 if the group has none."""
    return f"sum(IF({condition}, {value}, 0))"
