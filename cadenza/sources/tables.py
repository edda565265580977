"""Reading the service's tables and the declared matrix shape."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import folder_stamp


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The parquet table ``name`` stored under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tables_stamp(spark: SparkSession, root: str) -> str:
    """Changes whenever a table under ``root`` is replaced."""
    return f"{root.rstrip('/')} {folder_stamp(spark, root)}"


@dataclass(frozen=True)
class MatrixShape:
    """The declared listener × song matrix: ids run 1..n_users and 1..n_songs."""

    n_users: int
    n_songs: int

    @property
    def total_cells(self) -> int:
        return self.n_users * self.n_songs


def matrix_shape(spark: SparkSession, root: str) -> MatrixShape:
    """Shape declared by the account and catalogue tables (largest ids).

    Two max aggregates; parquet footers usually answer them without a scan.
    """
    n_users = table(spark, root, "listeners").agg(F.max("user_id")).first()[0]
    n_songs = table(spark, root, "songs").agg(F.max("song_id")).first()[0]
    return MatrixShape(int(n_users or 0), int(n_songs or 0))
