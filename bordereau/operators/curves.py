"""A space-filling curve for clustering rows on two columns, so that rows with similar values are stored together."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, greatest, least, lit, shiftright

from bordereau.functions.columns import collection_literal

CURVE_BITS = 16
_STEP_BITS = 4


def with_hilbert_index(
    df: DataFrame, output_col: str, x: Column, y: Column
) -> DataFrame:
    """Add the Hilbert curve index of the point `x, y`. Consecutive indices map to adjacent points.

    Coordinates are unsigned integers of `CURVE_BITS` bits. Out-of-range values are clamped, and nulls become 0.
    Each step maps four bits of both coordinates through a lookup table, which keeps the computation in codegen.
    Between steps, the lowest two bits hold the orientation.
    """
    x, y = (least(greatest(value, lit(0)), lit(2**CURVE_BITS - 1)) for value in (x, y))
    side = 2**_STEP_BITS
    transitions = collection_literal(_build_transition_table(), "array<long>")
    df = df.withColumn(output_col, lit(0).cast("long"))
    state = col(output_col)
    for shift in reversed(range(0, CURVE_BITS, _STEP_BITS)):
        offset = (state % 4 * side + shiftright(x, shift) % side) * side + shiftright(
            y, shift
        ) % side
        df = df.withColumn(
            output_col,
            shiftright(state, 2) * 4 * side**2 + get(transitions, offset.cast("int")),
        )
    return df.withColumn(output_col, shiftright(state, 2))


def _build_transition_table() -> list[int]:
    """Build the lookup table from each orientation and grid cell to `4 * Hilbert index + next orientation`."""
    transitions = []
    for swapped, mirrored, x, y in product(
        (0, 1), (0, 1), range(2**_STEP_BITS), range(2**_STEP_BITS)
    ):
        index = 0
        for bit in reversed(range(_STEP_BITS)):
            right, upper = (
                value >> bit & 1 ^ mirrored for value in ((y, x) if swapped else (x, y))
            )
            index = 4 * index + (3 * right ^ upper)
            if not upper:
                swapped, mirrored = swapped ^ 1, mirrored ^ right
        transitions.append(4 * index + 2 * swapped + mirrored)
    return transitions
