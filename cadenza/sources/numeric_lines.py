"""Raw comma-separated numeric lines: features then the label, last.

Parsing is built-in array expressions (``split``, ``transform``, ``exists``),
one projection per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.text import DECIMAL

# Reasons a non-blank numeric line cannot become a point.
REASONS = ("width", "number")


def validate_numeric_lines(lines: DataFrame, width: int = 9, line_col: str = "line") -> DataFrame:
    """Add ``values array<double>``, ``empties array<boolean>`` and ``reason``.

    Blank lines (empty strings) are removed: they give no point and are not
    failures. ``reason`` is 'width' when the line does not split into exactly
    ``width`` fields (empty fields count), else 'number' when a non-empty field
    is not a decimal number; null when the line is well formed. Empty fields
    parse as 0.
    """
    nonblank = lines.where(F.col(line_col) != "")
    parts = F.transform(F.split(F.col(line_col), ",", -1), lambda x: F.regexp_replace(x, r"^ +| +$", ""))
    bad_number = F.exists(parts, lambda x: (x != "") & ~x.rlike(DECIMAL))
    reason = F.when(F.size(parts) != width, "width").when(bad_number, "number")
    values = F.transform(parts, lambda x: F.when(x == "", F.lit(0.0)).otherwise(x.try_cast("double")))
    empties = F.transform(parts, lambda x: x == "")
    return nonblank.select(
        "*", values.alias("values"), empties.alias("empties"), reason.alias("reason")
    )


def read_numeric_text(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the text files at ``path``: ``line``, its ``file_name`` and ``line_id``.

    ``line_id`` is unique within one read. Lines end only at ``\\n``.
    """
    raw = spark.read.schema("value string").option("lineSep", "\n").text(path)
    return raw.select(F.monotonically_increasing_id().alias("line_id"), F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def to_points(validated: DataFrame) -> DataFrame:
    """Well-formed lines as labeled points: the last value is the label."""
    ok = validated.where(F.col("reason").isNull())
    n = F.size("values")
    return ok.select(
        "line_id",
        F.element_at("values", -1).alias("label"),
        F.slice("values", 1, n - 1).alias("features"),
    )


def quarantined(validated: DataFrame) -> DataFrame:
    """The lines that are no points, with the reason and whatever else names them."""
    return validated.where(F.col("reason").isNotNull()).drop("values", "empties")
