"""Helpers for building numeric SQL expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def double(value: float | None) -> str:
    """Return a SQL double literal for ``value`` with no loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def is_finite(value: str) -> str:
    """Return a predicate that is false for NaN and infinite values. Relies on Spark sorting NaN above infinity."""
    return f"abs(double({value})) < double('inf')"


def finite_or_null(value: str) -> str:
    """Cast ``value`` to double, replacing NaN and infinite values with null."""
    return f"IF({is_finite(value)}, double({value}), NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return a division expression that yields 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def bucket_index(value: str, edges: Sequence[float], *, inclusive: bool) -> str:
    """Return an expression counting the ascending ``edges`` below ``value`` (at or below it if ``inclusive``)."""
    operator = ">=" if inclusive else ">"

    def build_binary_search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"IF({value} {operator} {double(edges[mid])}, {build_binary_search(mid + 1, high)}, {build_binary_search(low, mid)})"

    return build_binary_search(0, len(edges))


def alias_exprs(exprs: Mapping[str, str]) -> list[str]:
    """Return aliased select expressions from a mapping of output column name to SQL expression."""
    return [f"{expr} AS `{name}`" for name, expr in exprs.items()]


def derive(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Apply SQL expressions like ``withColumns``: replace existing columns in place and append new ones."""
    return df.selectExpr(
        *alias_exprs({name: f"`{name}`" for name in df.columns} | dict(exprs))
    )
