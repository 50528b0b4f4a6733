"""Mergeable, bounded-size sketch aggregates that avoid sorting each group."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000


def percentile_rows(column: str, percentiles: Sequence[int]) -> Column:
    """Return approximate percentiles as an array of ``(percentile_no, column)`` structs.

    Each value occurs in the group; there is no interpolation.
    """
    values = F.percentile_approx(
        column, [pct / 100 for pct in percentiles], RANK_ACCURACY
    )
    return F.arrays_zip(
        F.lit(list(percentiles)).alias("percentile_no"), values.alias(column)
    )
