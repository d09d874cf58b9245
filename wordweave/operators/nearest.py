"""The nearest centroid by cosine, with distances compared as exact numbers.

For one vector, the centroid with the largest ``dot / |centroid|`` is the nearest.  Doubles settle
nearly every comparison.  Where two values are too close for them, the squares ``dot**2 / square``
are compared instead: both parts are whole numbers, and a long division writes out as many digits
of the ratio as it takes to tell any two such ratios apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Squared norms of more digits are compared as doubles only.
_SQUARE = "decimal(28,0)"
# Factor per step of the division; a rest below a squared norm times this fits a decimal.
_STEP = 10**9
# Different ratios with such denominators differ by more than 10**-56; seven steps give 63 digits.
_STEPS = 7
# Far above the rounding error of a double, far below most differences.
_CLOSE = 1e-12


def _division(rest: Column, digits: Column) -> Column:
    return F.struct(rest.cast("decimal(38,0)").alias("rest"), digits.alias("digits"))


def _digits(dot: Column, square: Column) -> Column:
    """``dot**2 / square`` as an array of whole numbers that sorts as the ratio does."""
    whole = dot.try_cast("decimal(19,0)")
    start = _division(F.try_multiply(whole, whole), F.array().cast("array<bigint>"))

    def step(state: Column, _: Column) -> Column:
        left = (state["rest"] % square).cast(_SQUARE) * F.lit(_STEP).cast("decimal(10,0)")
        return _division(left, F.array_append(state["digits"], F.call_function("div", state["rest"], square)))

    return F.aggregate(F.sequence(F.lit(0), F.lit(_STEPS)), start, step)["digits"]


def candidate(cluster_id: Column, dot: Column, norm: Column, square: Column) -> Column:
    """One centroid as ``nearest_cluster`` takes it.

    ``dot`` is the sum of its numerators over the vector's dimensions, ``norm`` the norm of all its
    numerators, and ``square`` the norm's exact square, or null if the numerators aren't whole.
    """
    return F.struct(
        cluster_id.cast("int").alias("id"),
        dot.cast("double").alias("dot"),
        norm.cast("double").alias("norm"),
        square.try_cast(_SQUARE).alias("square"),
    )


def nearest_cluster(candidates: Column, ratios: Column | None = None, ids: Column | None = None) -> Column:
    """Id of the nearest of the ``candidates``, an array in ascending order of id without zero norms.

    Exact ties go to the lowest id.  Null for an empty array.  ``ratios`` holds each candidate's
    ``dot / norm`` and ``ids`` its id, for callers that have them as plain columns; then the
    candidates are only put together where doubles leave a doubt.
    """

    def nearer(best: Column, other: Column) -> Column:
        a, b = best["dot"] / best["norm"], other["dot"] / other["norm"]
        slack = F.abs(a) * _CLOSE
        x, y = _digits(best["dot"], best["square"]), _digits(other["dot"], other["square"])
        whole = best["square"].isNotNull() & other["square"].isNotNull()
        exact = F.when(whole, F.when(best["dot"] > 0, y > x).otherwise(y < x))
        wins = F.when(b > a + slack, True).when(b < a - slack, False).otherwise(F.coalesce(exact, b > a))
        return F.when(wins, other).otherwise(best)

    if ratios is None:
        ratios = F.transform(candidates, lambda c: c["dot"] / c["norm"])
    falling = F.sort_array(ratios, asc=False)
    largest, second = F.get(falling, F.lit(0)), F.get(falling, F.lit(1))
    # Doubles settle a clear lead, and a largest ratio of zero: all that reach it tie exactly.
    settled = (largest == 0) | (second < largest - F.abs(largest) * _CLOSE)
    place = (F.array_position(ratios, largest) - 1).cast("int")
    first = F.get(candidates, place)["id"] if ids is None else F.get(ids, place)
    return F.when(settled, first).otherwise(F.aggregate(candidates, F.get(candidates, F.lit(0)), nearer)["id"])
