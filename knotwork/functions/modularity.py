"""Modularity formulas for the two modes supported by the community operators.

``k`` is a vertex's weighted degree, ``sigma_tot`` is the sum of ``k`` over a community, and ``M`` is
the sum over the whole graph, which equals twice the total edge weight.
"""

from __future__ import annotations

from enum import StrEnum

# When M is below this limit, the product of two weights fits in a signed 64-bit integer.
_LONG_PRODUCT_LIMIT = 3_000_000_000


class Mode(StrEnum):
    """Variant of the gain and modularity formulas.

    ``STANDARD`` follows Blondel et al. (2008) and Newman and Girvan (2004). ``CLAMPED`` merges more
    conservatively: a vertex's self-loops and internal weight count toward its current community, and
    modularity sums only the non-negative terms of vertices that still have edges.
    """

    STANDARD = "standard"
    CLAMPED = "clamped"


def scaled_modularity_gain(
    link_weight: str, k: str, sigma_tot: str, total_weight: int
) -> str:
    """Return SQL for ``link_weight - k * sigma_tot / M``, scaled by ``M`` to give an exact integer.

    Breaking a single tie differently changes every later Louvain pass, so gains are never compared as
    floating-point numbers.
    """
    sql_type = "bigint" if total_weight < _LONG_PRODUCT_LIMIT else "decimal(19, 0)"
    return (
        f"(CAST({link_weight} AS {sql_type}) * CAST({total_weight} AS {sql_type})"
        f" - CAST({k} AS {sql_type}) * CAST({sigma_tot} AS {sql_type}))"
    )


def unscale_gain(scaled_gain: str, total_weight: int) -> str:
    """Return SQL that converts a scaled gain to modularity by dividing by ``M`` squared."""
    return f"try_divide(double({scaled_gain}), pow({total_weight}, 2))"


def community_modularity(
    internal_weight: str, sigma_tot: str, total_weight: int
) -> str:
    """Return SQL for a community's modularity contribution. ``internal_weight`` counts each internal edge once."""
    return unscale_gain(
        scaled_modularity_gain(
            f"2 * {internal_weight}", sigma_tot, sigma_tot, total_weight
        ),
        total_weight,
    )
