"""Reproducible exact holdout split of the cells, global rather than per listener.

Cells are ordered by the hex MD5 of ``'<seed>:<user_id>:<song_id>'``, then by
the ids; the first ``n − floor(train_fraction · n)`` cells are validation.

A global ``row_number`` would send every cell to one task. Instead we find the
key of the last validation cell: count cells per 4-hex-digit prefix of the hash
(at most 65,536 groups), walk the counts on the driver to the prefix holding
the target rank, and repeat inside it with the next four digits until the
bucket is small enough to read. MD5 is uniform, so each level shrinks the
bucket about 65,536-fold. The flag is then one comparison per cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.operators.interactions import train_count

_DIGITS_PER_LEVEL = 4
_FINAL_BUCKET_ROWS = 50_000


def split_hash(seed: int) -> Column:
    text = F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string"), F.col("song_id").cast("string"))
    return F.md5(text)


def _kth_key(keyed: DataFrame, k: int) -> tuple[str, int, int]:
    """(hash, user_id, song_id) of the k-th smallest cell key, 1-based."""
    prefix, remaining = "", k
    while True:
        bucket = keyed.where(F.col("_h").startswith(prefix)) if prefix else keyed
        width = len(prefix) + _DIGITS_PER_LEVEL
        counts = sorted(
            (r[0], r[1])
            for r in bucket.groupBy(F.substring("_h", 1, width).alias("p")).count().collect()
        )
        for p, n in counts:
            if remaining <= n:
                prefix = p
                break
            remaining -= n
        else:
            raise ValueError("rank beyond the number of cells")
        if n <= _FINAL_BUCKET_ROWS or width >= 32:
            rows = keyed.where(F.col("_h").startswith(prefix)).select("_h", "user_id", "song_id").collect()
            rows.sort(key=lambda r: (r[0], r[1], r[2]))
            r = rows[remaining - 1]
            return r[0], int(r[1]), int(r[2])


def holdout_split(weighted: DataFrame, train_fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """``weighted`` (user_id, song_id, weight, …) plus ``is_validation``.

    ``weighted`` should be a stored table: it is scanned once per level.
    """
    keyed = weighted.withColumn("_h", split_hash(seed))
    n = weighted.count()
    n_validation = n - train_count(n, train_fraction)
    if n_validation == 0:
        flag = F.lit(False)
    else:
        h, u, s = _kth_key(keyed, n_validation)
        hc, uc, sc = F.col("_h"), F.col("user_id"), F.col("song_id")
        flag = (hc < h) | ((hc == h) & ((uc < u) | ((uc == u) & (sc <= s))))
    return keyed.withColumn("is_validation", flag).drop("_h")
