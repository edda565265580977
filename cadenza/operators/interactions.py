"""From play reports to confidence-weighted interaction cells.

A *valid* report names a listener in 1..n_users and a song in 1..n_songs and
carries a count that is not null, not NaN and above 0. A *cell* is one
(user_id, song_id) pair of valid reports; its count is that of the report
with the largest report_id (the latest to arrive).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.sources.dump_lines import positive_count
from cadenza.sources.tables import MatrixShape


def positive_plays(reports: DataFrame) -> DataFrame:
    """Reports with both ids present and a usable positive count (ids not range-checked)."""
    keep = F.col("user_id").isNotNull() & F.col("song_id").isNotNull() & positive_count(F.col("plays"))
    return reports.where(keep).select("report_id", "user_id", "song_id", "plays")


def in_shape(shape: MatrixShape, user: str = "user_id", song: str = "song_id") -> Column:
    """Both ids present and inside the declared 1-based shape."""
    return (
        F.col(user).isNotNull()
        & F.col(song).isNotNull()
        & F.col(user).between(1, shape.n_users)
        & F.col(song).between(1, shape.n_songs)
    )


def rebase_ids(reports: DataFrame, shape: MatrixShape, base: int = 1) -> DataFrame:
    """0-based matrix positions of every report with both ids, flagged when outside the shape."""
    with_ids = reports.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
    user_pos = F.col("user_id") - base
    song_pos = F.col("song_id") - base
    in_range = (user_pos >= 0) & (user_pos < shape.n_users) & (song_pos >= 0) & (song_pos < shape.n_songs)
    return with_ids.select(
        "report_id",
        user_pos.alias("user_pos"),
        song_pos.alias("song_pos"),
        "plays",
        in_range.alias("in_range"),
    )


def valid_reports(reports: DataFrame, shape: MatrixShape) -> DataFrame:
    """Reports that may set a cell: ids in shape and a usable positive count.

    Written as one filter so the range and null checks reach the parquet scan.
    """
    return reports.where(in_shape(shape) & positive_count(F.col("plays")))


def pair_summary(valid: DataFrame, order_col: str = "report_id") -> DataFrame:
    """Per (user_id, song_id): latest count, its report, and the raw repeat figures.

    One aggregation with a map-side partial step: a pair reported a million
    times reaches the reducer as one partial buffer per map task.
    """
    return valid.groupBy("user_id", "song_id").agg(
        F.max_by("plays", order_col).alias("plays"),
        F.max(order_col).alias("last_report_id"),
        F.count("*").alias("n_reports"),
        F.sum("plays").alias("sum_plays"),
        F.min("plays").alias("min_plays"),
        F.max("plays").alias("max_plays"),
    )


def latest_play_cells(summary: DataFrame) -> DataFrame:
    return summary.select("user_id", "song_id", "plays", "n_reports")


def repeated_pairs(summary: DataFrame) -> DataFrame:
    """Pairs with two or more valid reports, with the kept and the summed count."""
    return summary.where(F.col("n_reports") >= 2).select(
        "user_id",
        "song_id",
        "n_reports",
        F.col("plays").alias("latest_plays"),
        "sum_plays",
        "min_plays",
        "max_plays",
    )


def matrix_stats(summary: DataFrame, shape: MatrixShape) -> DataFrame:
    """One row: shape, fill and total plays, plus the raw figures that count repeats."""
    total_cells = F.lit(shape.total_cells).cast("bigint")
    agg = summary.agg(
        F.count("*").alias("nonzero"),
        F.coalesce(F.sum("plays"), F.lit(0.0)).alias("total_plays"),
        F.coalesce(F.sum("n_reports"), F.lit(0)).cast("bigint").alias("raw_nonzero"),
        F.coalesce(F.sum("sum_plays"), F.lit(0.0)).alias("raw_total_plays"),
    )
    return agg.select(
        F.lit(shape.n_users).cast("bigint").alias("n_users"),
        F.lit(shape.n_songs).cast("bigint").alias("n_songs"),
        total_cells.alias("total_cells"),
        "nonzero",
        (total_cells - F.col("nonzero")).alias("zeros"),
        "total_plays",
        "raw_nonzero",
        "raw_total_plays",
    )


def confidence_alpha(stats: DataFrame) -> DataFrame:
    """alpha = zeros / total_plays, and the raw figure that counts every repeated report.

    With no cell there is no scale: the query fails instead of returning a row.
    """
    fail = F.raise_error(F.lit("confidence alpha needs at least one valid positive count"))
    alpha = F.when(F.col("nonzero") == 0, fail).otherwise(F.col("zeros") / F.col("total_plays"))
    alpha_raw = (F.col("total_cells") - F.col("raw_nonzero")) / F.col("raw_total_plays")
    return stats.select(alpha.cast("double").alias("alpha"), alpha_raw.alias("alpha_raw"))


def alpha_value(stats: DataFrame) -> float:
    """The scale as a driver-side scalar (one aggregated row)."""
    row = stats.select("nonzero", "zeros", "total_plays").first()
    if row is None or row["nonzero"] == 0:
        raise ValueError("confidence alpha needs at least one valid positive count")
    return float(row["zeros"]) / float(row["total_plays"])


def scaled_cells(cells: DataFrame, alpha: float) -> DataFrame:
    """Each cell's confidence weight r = alpha · plays."""
    return cells.select("user_id", "song_id", "plays", (F.lit(alpha) * F.col("plays")).alias("weight"))


def with_confidence(weighted: DataFrame) -> DataFrame:
    """Preference 1 where the weight is non-zero, else 0; confidence 1 + weight."""
    w = F.col("weight")
    return weighted.select(
        "*",
        F.when(w != 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("preference"),
        (F.lit(1.0) + w).alias("confidence"),
    )


def listener_activity(summary: DataFrame) -> DataFrame:
    """Per listener: songs, total and largest count, and valid reports sent."""
    return summary.groupBy("user_id").agg(
        F.count("*").alias("n_songs"),
        F.sum("plays").alias("total_plays"),
        F.max("plays").alias("max_plays"),
        F.sum("n_reports").cast("bigint").alias("n_reports"),
    )


def song_totals(cells: DataFrame) -> DataFrame:
    """Per song with a cell: listeners (its cells) and total plays."""
    return cells.groupBy("song_id").agg(
        F.count("*").alias("listeners"), F.sum("plays").alias("total_plays")
    )


def train_count(n: int, train_fraction: float) -> int:
    """floor(train_fraction · n), exact for decimal fractions such as 0.8."""
    return int(Fraction(str(train_fraction)) * n // 1)
