"""SQL expression helpers for graph metrics."""

from __future__ import annotations

# Sentinel clustering coefficient for a vertex with fewer than two edges.
UNDEFINED_CLUSTERING = -1.0

# Relative tolerance within which floating-point scores are treated as tied.
TIE_TOLERANCE = 1e-9


def pair_count(count: str) -> str:
    """Return SQL for ``count * (count - 1) / 2``, dividing first to avoid intermediate 64-bit overflow."""
    return f"if({count} % 2 = 0, ({count} DIV 2) * ({count} - 1), {count} * (({count} - 1) DIV 2))"


def clustering(
    triangles: str, wedges: str, undefined: float | None = UNDEFINED_CLUSTERING
) -> str:
    """Return SQL for the fraction of wedges closed by a triangle, or ``undefined`` if there are no wedges."""
    fallback = "NULL" if undefined is None else f"double('{undefined}')"
    return f"coalesce(try_divide({triangles}, {wedges}), {fallback})"


def truncate_to_significant_digits(value: str, digits: int) -> str:
    """Return SQL that rounds ``value`` to ``digits`` significant digits."""
    return f"double(format_string('%.{digits - 1}e', double({value})))"
