"""Table writes: every output goes to a new folder, read back to cut lineage."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a folder that must not exist yet, then read it back.

    Spark writes ``_SUCCESS`` only after every task committed, so a reader that
    requires it never sees a half-written table.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system and path object for ``path``; one without a scheme belongs to Spark's default file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def write_checked_table(
    df: DataFrame, path: str, check: Callable[[DataFrame], None], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a new folder and mark it complete only if ``check`` accepts what was written.

    Without the ``_SUCCESS`` marker readers treat the folder as unfinished.
    """
    spark = df.sparkSession
    writer = df.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.partitionBy(*partition_by).parquet(path)
    written = spark.read.parquet(path)
    check(written)
    files, marker = file_system(spark, f"{path}/_SUCCESS")
    files.create(marker).close()
    return written
