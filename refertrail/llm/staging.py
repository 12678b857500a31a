"""Cutting lineage through the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share: ``spark.checkpoint.dir``, else one under the warehouse."""
    named = spark.conf.get("spark.checkpoint.dir", None)
    return named or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"


def cut(df: DataFrame) -> DataFrame:
    """``df`` written to reliable checkpoint files, so lost executors and later readers never recompute it."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def discard(*stored: DataFrame) -> None:
    """Deletes the checkpoint files of frames that ``cut`` returned, once nothing reads them any more.

    Spark drops the shuffle files of frames that are gone when the JVM collects garbage, which may take
    longer than an iteration over small tables needs to fill a disk with them. So it is asked to.
    """
    for df in stored:
        file = df._jdf.queryExecution().logical().rdd().getCheckpointFile()
        if file.isDefined():
            _delete(df.sparkSession, file.get())
        df.sparkSession.sparkContext._jvm.java.lang.System.gc()


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def delete_at_exit(spark: SparkSession, folder: str) -> None:
    """Deletes a folder that this run made when its session ends."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
