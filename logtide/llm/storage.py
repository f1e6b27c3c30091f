"""Reading the corpus and writing intermediate tables to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.session import new_run_dir, table_path


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus: one row per document with ``doc_id`` and ``text``."""
    return spark.read.parquet(table_path(base_dir, "documents"))


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    Later passes then read the table instead of repeating the work, also after
    an executor is lost.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
