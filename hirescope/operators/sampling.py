"""Stratified row sampling for manual review.

Each row is kept independently (a Bernoulli trial) with its stratum's
probability, so every stratum is sampled at its own rate without counting the
strata first or collecting anything to the driver. The trial uses a seeded
per-partition generator: a recomputed partition of the same input draws the
same rows, so a lost executor does not change the sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import col_of


def stratified_sample(
    df: DataFrame,
    stratum: str | None = None,
    fraction: float = 0.1,
    fractions: dict[str, float] | None = None,
    seed: int = 17,
) -> DataFrame:
    """Rows kept with probability ``fractions[stratum value]`` (``fraction`` for strata
    not listed). Repeated rows are separate trials; columns are unchanged."""
    p = F.lit(float(fraction))
    if fractions:
        lookup = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
        p = F.coalesce(F.try_element_at(lookup, col_of(stratum)), p)
    return df.where(F.rand(seed) < p)
