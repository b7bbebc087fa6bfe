"""Tables that operators keep between steps, in the shared folder of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hostlens.session import table_root

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder path for this call alone, under the session's shared checkpoint folder."""
    return f"{table_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once and return it read back.

    Later steps scan the files instead of computing ``df`` again, and a lost executor
    costs a re-read. The shuffle files behind ``df`` are freed at once: nothing reads them
    again, and until the driver's next garbage collection they would fill the executors' disks.
    """
    spark = df.sparkSession
    path, before = new_folder(spark, name), spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
