"""Vector expressions on ``array<double>`` columns, evaluated in the JVM."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Σ a[i]·b[i]; null when either side is null (callers coalesce to 0)."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def squared_norm(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v * v)


def scale(a: Column, by: Column) -> Column:
    return F.transform(a, lambda v: v * by)


def head(a: Column, rank: int) -> Column:
    """The first ``rank`` entries (a rank-K model uses the leading factors)."""
    return F.slice(a, 1, rank)


def zeros(rank: int) -> Column:
    return F.array_repeat(F.lit(0.0), rank)


def built_factors(id_col: Column, rank: int) -> Column:
    """Deterministic factors from an id: ((id·(2k+1)) mod 101)/100 − 0.5, k = 0..rank−1."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(rank - 1)),
        lambda k: F.pmod(id_col * (k * 2 + 1), F.lit(101)) / F.lit(100.0) - F.lit(0.5),
    )


def _unit_uniform(h: Column) -> Column:
    """A 64-bit hash mapped to (0, 1) through its top 53 bits."""
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(2**53))


def normal_factors(id_col: Column, rank: int, seed: int) -> Column:
    """Standard-normal draws keyed by (seed, id, position): Box–Muller on two hashes.

    Independent of partitioning and task count, unlike ``randn``.
    """

    def draw(k: Column) -> Column:
        u1 = _unit_uniform(F.xxhash64(F.lit(seed), id_col, k, F.lit(0)))
        u2 = _unit_uniform(F.xxhash64(F.lit(seed), id_col, k, F.lit(1)))
        return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)

    return F.transform(F.sequence(F.lit(0), F.lit(rank - 1)), draw)


def uniform_factors(id_col: Column, rank: int, seed: int) -> Column:
    """Uniform draws from [0, 1) keyed by (seed, id, position), whatever the partitioning."""
    return F.transform(F.sequence(F.lit(0), F.lit(rank - 1)), lambda k: _unit_uniform(F.xxhash64(F.lit(seed), id_col, k)))


def sum_vectors(
    df: DataFrame, group_cols: list[str], vec: Column, size: int, name: str, weight: Column | None = None
) -> DataFrame:
    """Element-wise sum of ``weight · vec`` per group, as ``size`` native sums.

    Each sum is a codegen'd partial aggregate of ``vec[i] · weight``, so hot
    groups are combined on the map side and no per-row array is built. Use for
    short vectors (a rank-K right-hand side).
    """
    w = F.lit(1.0) if weight is None else weight
    parts = [F.sum(F.get(vec, i) * w).alias(f"_v{i}") for i in range(size)]
    agg = df.groupBy(*group_cols).agg(*parts)
    return agg.select(*group_cols, F.array(*[F.col(f"_v{i}") for i in range(size)]).alias(name))


def vector_sum_agg(c: Column) -> Column:
    """Aggregate: element-wise sum of a long ``array<double>`` (JVM Summarizer)."""
    return vector_to_array(Summarizer.sum(array_to_vector(c)))
