"""Sketch-based aggregates and repeatable sampling for large volumes.

Distinct counts use HyperLogLog sketches (`hll_sketch_agg`): mergeable, a few
KB per group whatever its size, and exact while a group holds few values
(the sketch keeps a plain list of hashes until it fills). Quantiles use
Spark's mergeable quantile summary (`percentile_approx`), whose rank error is
bounded by 1/accuracy of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the sketch's register count: relative standard error ~1.04/sqrt(2^14) = 0.8%.
HLL_LG_CONFIG_K = 14
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Estimated distinct non-NULL `value` per `key` (NULL key its own group)."""
    return df.groupBy(key).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_CONFIG_K)), F.lit(0))
        .cast("bigint").alias(out))


def approx_quantiles(df: DataFrame, key: str, value: str, probs: list[float],
                     names: list[str], count_name: str) -> DataFrame:
    """Exact row count and approximate quantiles of `value` per `key`."""
    q = F.percentile_approx(value, probs, QUANTILE_ACCURACY)
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name), q.alias("_q"))
    return agg.select(key, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


# Audit sampling fractions by exact decision status; every other value, NULL included, uses the rest.
AUDIT_FRACTIONS = {"approved": 0.01, "rejected": 0.05, "manual_review": 0.05}
AUDIT_OTHER_FRACTION = 0.10


def stratified_sample(df: DataFrame, key: str, fractions: dict[str, float],
                      other_fraction: float, seed: int, row_id: list[str]) -> DataFrame:
    """Keep each row independently with its stratum's fraction (Bernoulli sampling).

    The draw is a hash of the seed and the columns `row_id`, which tell rows
    apart, so the same seed and input give the same rows however the files are
    split into tasks. Values outside `fractions` (and NULL) share
    `other_fraction`. The columns of `row_id` are dropped.
    """
    fraction = F.lit(other_fraction)
    for value, f in fractions.items():
        fraction = F.when(F.col(key) == value, F.lit(f)).otherwise(fraction)
    draw = F.pmod(F.xxhash64(F.lit(seed), *row_id), F.lit(1 << 40)) / float(1 << 40)
    return df.where(draw < fraction).drop(*row_id)
