"""Micro-batch outputs kept as one Parquet folder per batch id.

A micro-batch writes its rows to ``<folder>/batch_id=<n>`` with overwrite, so
a batch that is run again after a failure replaces its own earlier attempt
and no row is stored twice. Readers see every committed batch as one table
with an integer ``batch_id`` column.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refertrail.session import checkpoint_dir

BATCH_ID = "batch_id"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{BATCH_ID}={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    """All batches written under ``folder`` (ids up to ``upto`` if given); empty if none was written."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType(), True)])
    try:
        df = spark.read.schema(full).option("basePath", folder).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
    return df if upto is None else df.where(F.col(BATCH_ID) <= upto)


def state_root(spark: SparkSession) -> str:
    """Folder for stream checkpoints and outputs: the cluster's shared checkpoint folder, else the warehouse."""
    shared = checkpoint_dir(spark)
    base = shared if shared else spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/refertrail-stream"
