"""Global competition rank (SQL ``rank()``) without a one-partition window.

A window with no PARTITION BY moves every row to one task, and so do many tied rows
under range partitioning. Here the rows are counted per distinct value first. The
values are range-partitioned and summed up in order, each partition shifted by the rows
of those before it, and the ranks are joined back to the rows by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import new_run_dir, save_table


def rank_desc(df: DataFrame, value_col: str, out_col: str = "rank") -> DataFrame:
    """``df`` plus ``out_col`` = 1 + number of rows with a larger ``value_col``.

    The value column must not be null. ``df`` is evaluated twice.
    """
    spark, down = df.sparkSession, F.col(value_col).desc()
    counts = df.groupBy(value_col).agg(F.count("*").alias("_n"))
    # Stored once, so that partition numbers stay the same if an executor is lost.
    values = save_table(counts.repartitionByRange(down).withColumn("_part", F.spark_partition_id()), new_run_dir(spark, "rank"))
    offsets, total = [], 0
    for part, n in sorted((r["_part"], r["n"]) for r in values.groupBy("_part").agg(F.sum("_n").alias("n")).collect()):
        offsets.append((part, total))
        total += n
    shifts = spark.createDataFrame(offsets, "_part int, _offset long")
    larger = F.sum("_n").over(Window.partitionBy("_part").orderBy(down).rowsBetween(Window.unboundedPreceding, -1))
    ranks = values.join(F.broadcast(shifts), "_part").select(value_col, (F.col("_offset") + F.coalesce(larger, F.lit(0)) + 1).cast("int").alias(out_col))
    return df.join(ranks, value_col).select(*df.columns, out_col)
