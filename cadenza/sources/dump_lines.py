"""Raw play-count dump lines: ``user⇥song⇥count[⇥extra…]``.

Validation is a single projection of built-in expressions, so it runs inside
whole-stage code generation and never leaves the JVM. Each line gets either a
typed (user_id, song_id, plays) or the first rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.text import field, is_count, is_digits, is_nan_word, strip_blanks
from cadenza.sources.tables import MatrixShape

# Reasons a dump line is quarantined, in the order the rules are checked.
REASONS = ("fields", "user", "song", "count", "user_range", "song_range")

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])


def _in_range(c: Column, n: int) -> Column:
    return c.isNotNull() & (c >= 1) & (c <= n)


def validate_dump_lines(lines: DataFrame, shape: MatrixShape, line_col: str = "line") -> DataFrame:
    """Add ``user_id``, ``song_id``, ``plays`` and ``reason`` to every line.

    ``reason`` is null for a well-formed line and otherwise names the first
    broken rule (see ``REASONS``). Ids stay 1-based. Zero, negative and NaN
    counts are well formed; callers drop them when building cells.

    The work is staged in projections (split once, trim each field once, test
    each rule once); Catalyst keeps a projection apart when merging it would
    repeat a costly expression, so no regex or split runs twice per line.
    """
    cols = lines.columns
    parts = lines.select(*cols, F.split(F.col(line_col), "\t", -1).alias("_parts"))
    fields = parts.select(
        *cols,
        F.size("_parts").alias("_n"),
        strip_blanks(field(F.col("_parts"), 0)).alias("_fu"),
        strip_blanks(field(F.col("_parts"), 1)).alias("_fs"),
        strip_blanks(field(F.col("_parts"), 2)).alias("_fc"),
    )
    tests = fields.select(
        *cols,
        "_n",
        "_fu",
        "_fs",
        "_fc",
        is_digits(F.col("_fu")).alias("_ud"),
        is_digits(F.col("_fs")).alias("_sd"),
        is_count(F.col("_fc")).alias("_cd"),
        is_nan_word(F.col("_fc")).alias("_cn"),
    )
    typed = tests.select(
        *cols,
        "_n",
        "_ud",
        "_sd",
        "_cd",
        "_cn",
        # Digit strings too long for a long become null and fail the range rule.
        F.when(F.col("_ud"), F.col("_fu").try_cast("bigint")).alias("user_id"),
        F.when(F.col("_sd"), F.col("_fs").try_cast("bigint")).alias("song_id"),
        F.when(F.col("_cn"), F.lit(float("nan"))).when(F.col("_cd"), F.col("_fc").try_cast("double")).alias("plays"),
    )
    reason = (
        F.when(F.col("_n") < 3, "fields")
        .when(~F.col("_ud"), "user")
        .when(~F.col("_sd"), "song")
        .when(~(F.col("_cd") | F.col("_cn")), "count")
        .when(~_in_range(F.col("user_id"), shape.n_users), "user_range")
        .when(~_in_range(F.col("song_id"), shape.n_songs), "song_range")
    )
    return typed.select(*cols, "user_id", "song_id", "plays", reason.alias("reason"))


def positive_count(plays: Column) -> Column:
    """True for a usable count: not null, not NaN and above 0.

    Spark orders NaN above every number, so ``plays > 0`` alone keeps NaN.
    """
    return plays.isNotNull() & ~F.isnan(plays) & (plays > 0)


def quarantined(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull())


def latest_cells(validated: DataFrame, order_col: str = "line_id") -> DataFrame:
    """One row per (user_id, song_id): the positive count of its latest line.

    A partial (map-side) ``max_by`` runs before the shuffle, so a hot pair or a
    hot song costs one buffer per map task, not one row per line. The keep rule
    sits inside the aggregate rather than in a filter: a filter would be pushed
    below the validation projections and evaluate every rule a second time.
    """
    keep = usable(validated)
    cells = validated.groupBy("user_id", "song_id").agg(
        F.max_by(F.when(keep, F.col("plays")), F.when(keep, F.col(order_col))).alias("plays")
    )
    return cells.where(F.col("plays").isNotNull())


def usable(validated: DataFrame) -> Column:
    """A well-formed line with a usable positive count."""
    return F.col("reason").isNull() & positive_count(F.col("plays"))


def read_dump_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Scan a folder of tab-separated dump files as lines, keeping load order.

    The schema is declared (one string column), lines end only at ``\\n`` so a
    stray carriage return stays inside its line, and ``seq`` orders lines by
    file name, then position in the file: the file's split offset, then the
    row's position inside its split (which one task reads in order).
    """
    raw = spark.read.schema(LINE_SCHEMA).option("lineSep", "\n").text(folder)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.struct(
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("seq"),
        F.col("value").alias("line"),
    )


def ingest_dump_folder(spark: SparkSession, folder: str, shape: MatrixShape, out: str) -> tuple[DataFrame, DataFrame]:
    """Read a folder of dump files; write and return (cells, quarantine).

    Lines keep their load order through ``seq`` (file name, then position), and
    a pair's latest line is the last one in that order.
    """
    lines = read_dump_folder(spark, folder)
    validated = validate_dump_lines(lines, shape)
    quarantine = validated.where(F.col("reason").isNotNull()).select(
        "file_name", F.col("seq.block").alias("block"), F.col("seq.row").alias("row"), "line", "reason"
    )
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    cells = latest_cells(validated, order_col="seq")
    cells.write.mode("overwrite").parquet(f"{out}/cells")
    return spark.read.parquet(f"{out}/cells"), spark.read.parquet(f"{out}/quarantine")
