"""Writers for results and warehouse tables.

Tables are written as Parquet snapshots: a job writes a complete new version
into a fresh folder and readers switch to it, because plain Parquet has no
in-place update or merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FILE_ROWS = 500_000


def write_csv(df: DataFrame, path: str, order_by=None) -> None:
    """Write a result as header CSV; ``order_by`` fixes the row order within the output.

    The range-partitioned sort keeps the write parallel: part files follow
    the order, so reading them in name order gives the ordered result. Quotes
    in texts are doubled, as ``read_csv_columns`` and spreadsheets expect, and
    spaces around a text stay. A file with line breaks in its texts can only be
    read as a whole, so files end after ``FILE_ROWS`` rows.
    """
    out = df.orderBy(*order_by) if order_by else df
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "maxRecordsPerFile": FILE_ROWS}
    out.write.mode("overwrite").options(**options).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job has finished writing this folder, on any file system that Spark reads."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def publish_table(spark: SparkSession, staged: str, path: str) -> None:
    """Make a table that this run has written to ``staged`` the one at ``path``.

    A new table is moved there; over an existing one the rows are written as a new snapshot.
    """
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (staged, path))
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(target) or not store.rename(source, target):
        write_table(spark.read.parquet(staged), path)


def append_table(df: DataFrame, path: str) -> int:
    """Append rows and return how many were written (one pass, counted as written)."""
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    obs = Observation("appended")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return int(obs.get.get("rows", 0))
