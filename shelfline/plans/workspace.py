"""Shared folders for jobs that write tables, checkpoints or stream state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which driver and executors must share.

    A session without that setting gets a folder beside its managed tables, since executors write
    those too. The folder is set as the checkpoint folder, so ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder under the checkpoint root; whatever writes there creates it."""
    return f"{checkpoint_root(spark)}/shelfline/{purpose}/{uuid.uuid4().hex}"


def staged(df: DataFrame, purpose: str, *partition_columns: str) -> DataFrame:
    """The rows of a DataFrame, written once as a Parquet table in the shared folder and read back.

    This cuts the lineage, survives lost executors, and gives the optimizer the table's real size.
    With ``partition_columns``, a reader of few of their values skips the other rows.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.partitionBy(*partition_columns).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
