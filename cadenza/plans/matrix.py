"""Building the interaction matrix of one table set: cells, scale and split."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators import interactions as ops
from cadenza.operators.split import holdout_split
from cadenza.session import new_run_dir, save_table
from cadenza.sources import dump_lines
from cadenza.sources.tables import MatrixShape, matrix_shape, table

PLAY_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


@dataclass
class Matrix:
    """Cells of one table set and what is derived from them."""

    spark: SparkSession
    root: str
    shape: MatrixShape
    work: str
    before: datetime | None = None  # only reports from before this moment

    def reports(self) -> DataFrame:
        reports = table(self.spark, self.root, "play_counts")
        return reports if self.before is None else reports.where(F.col("reported_at") < moment(self.before))

    def valid(self) -> DataFrame:
        return ops.valid_reports(self.reports(), self.shape)

    def summary(self) -> DataFrame:
        return ops.pair_summary(self.valid())

    def stats(self) -> DataFrame:
        return ops.matrix_stats(self.summary(), self.shape)

    def stored_summary(self) -> DataFrame:
        if not hasattr(self, "_summary"):
            self._summary = save_table(self.summary(), f"{self.work}/pair_summary")
        return self._summary

    def alpha(self) -> float:
        return ops.alpha_value(ops.matrix_stats(self.stored_summary(), self.shape))

    def weighted(self) -> DataFrame:
        cells = self.stored_summary().select("user_id", "song_id", "plays")
        return ops.scaled_cells(cells, self.alpha())

    def split(self, train_fraction: float = 0.8, seed: int = 42) -> DataFrame:
        key = f"_split_{train_fraction}_{seed}"
        if not hasattr(self, key):
            weighted = save_table(self.weighted(), f"{self.work}/weighted")
            split = holdout_split(weighted, train_fraction, seed)
            setattr(self, key, save_table(split, f"{self.work}/split-{seed}"))
        return getattr(self, key)


def moment(at: datetime) -> Column:
    """A timestamp literal that no session time zone shifts."""
    return F.timestamp_seconds(F.lit(int(at.timestamp())))


def matrix_from_reports(spark: SparkSession, root: str, label: str = "matrix", before: datetime | None = None) -> Matrix:
    return Matrix(spark, root, matrix_shape(spark, root), new_run_dir(spark, label), before)


def read_play_lines(spark: SparkSession, root: str) -> DataFrame:
    """The dump lines table, read with its declared schema."""
    path = f"{root.rstrip('/')}/play_lines.parquet"
    return spark.read.schema(PLAY_LINE_SCHEMA).parquet(path)


def dump_figures(validated: DataFrame, shape: MatrixShape, order_col: str = "line_id") -> DataFrame:
    """Fill and alpha of the dump's cells, with the raw figures that count every repeated line."""
    keep = dump_lines.usable(validated)
    grouped = validated.groupBy("user_id", "song_id").agg(
        F.max_by(F.when(keep, F.col("plays")), F.when(keep, F.col(order_col))).alias("plays"),
        F.count(F.when(keep, 1)).alias("n_lines"),
        F.sum(F.when(keep, F.col("plays"))).alias("sum_plays"),
    )
    summary = grouped.where(F.col("n_lines") > 0)
    total = float(shape.total_cells)
    agg = summary.agg(
        F.count("*").alias("nonzero"),
        F.sum("plays").alias("total_plays"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("raw_nonzero"),
        F.sum("sum_plays").alias("raw_total_plays"),
    )
    return agg.select(
        "nonzero",
        "total_plays",
        ((F.lit(total) - F.col("nonzero")) / F.col("total_plays")).alias("alpha"),
        "raw_nonzero",
        "raw_total_plays",
        ((F.lit(total) - F.col("raw_nonzero")) / F.col("raw_total_plays")).alias("alpha_raw"),
    )
