"""Session-level helpers: where intermediate tables live, and lineage cuts.

Intermediate tables (checkpoints, saved factors, stream state) go under the
shared folder named by ``spark.checkpoint.dir``. When a session has none set,
a folder inside the SQL warehouse directory is used and registered as the
checkpoint directory, so ``DataFrame.checkpoint()`` works as well.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCRATCH_NAME = "cadenza-work"


def work_root(spark: SparkSession) -> str:
    """Shared folder for this library's intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/" + _SCRATCH_NAME
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job; never reused."""
    return f"{work_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when absent)."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def folder_stamp(spark: SparkSession, path: str) -> str:
    """Digest of the names, sizes and modification times of all files below ``path``."""
    fs, jpath = _hadoop_fs(spark, path)
    files, entries = fs.listFiles(jpath, True), []
    while files.hasNext():
        s = files.next()
        entries.append((str(s.getPath()), s.getLen(), s.getModificationTime()))
    return hashlib.sha256(repr(sorted(entries)).encode()).hexdigest()


def content_stamp(df: DataFrame) -> str:
    """Count and hash sum of the rows: the same for the same rows in any order."""
    return str(tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()))


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return a DataFrame reading it back.

    This is how long plans are cut: the result is durable on shared storage,
    so a lost executor costs a re-read, not a recomputation of the lineage.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
