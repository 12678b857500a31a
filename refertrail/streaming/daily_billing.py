"""Daily billed euros per billing source, kept by a streaming aggregation.

Invoice lines (``laskut``) and visit billing rows (``kaynnit``) arrive as
append-only streams. A stateful aggregation keeps, per source and day, the
line count, the euro sum and the count of credit lines; each micro-batch
writes the keys it changed, and the current table is, per key, the row of the
latest batch. The state (one row per source and day) lives in the query's
checkpoint, so a restarted query resumes from its last committed batch and
counts no input row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from refertrail.streaming.batches import BATCH_ID, read_batches, write_batch
from refertrail.streaming.sources import StreamSource, read_table_stream

BILLING_STREAM_TABLES = ("laskut", "kaynnit")

# Version of the folder layout under the state folder; a new layout starts a new state.
STATE_LAYOUT = 1

# The same daily totals over the whole tables, as SQL, for checking the stream.
DAILY_BILLING_SQL = """
SELECT 'laskut' AS lahde, pvm,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(m_mk) AS DECIMAL(22,2)) AS euros,
       CAST(count(*) FILTER (WHERE m_mk < 0) AS BIGINT) AS credit_lines
FROM laskut GROUP BY pvm
UNION ALL
SELECT 'kaynnit' AS lahde, pvm,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(m_mk) AS DECIMAL(22,2)) AS euros,
       CAST(count(*) FILTER (WHERE m_mk < 0) AS BIGINT) AS credit_lines
FROM kaynnit GROUP BY pvm
"""

DAILY_BILLING_SCHEMA = T.StructType([
    T.StructField("lahde", T.StringType()),
    T.StructField("pvm", T.IntegerType()),
    T.StructField("lines", T.LongType()),
    T.StructField("euros", T.DecimalType(22, 2)),
    T.StructField("credit_lines", T.LongType()),
])


def billing_lines(laskut: DataFrame, kaynnit: DataFrame) -> DataFrame:
    """Net euros of every billing row, tagged with its source."""
    return laskut.select(F.lit("laskut").alias("lahde"), "pvm", "m_mk").unionByName(
        kaynnit.select(F.lit("kaynnit").alias("lahde"), "pvm", "m_mk")
    )


def daily_billing(lines: DataFrame) -> DataFrame:
    """Per source and day: lines (repeats counted), euros (NULLs ignored) and credit lines."""
    return lines.groupBy("lahde", "pvm").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("m_mk").cast("decimal(22,2)").alias("euros"),
        F.count(F.when(F.col("m_mk") < 0, True)).alias("credit_lines"),
    )


class DailyBillingStream:
    """Streaming daily billing with its checkpoint and output under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.updates = f"{self.state_dir}/updates"
        self.checkpoint = f"{self.state_dir}/checkpoint"

    def start(self, laskut: DataFrame, kaynnit: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Start the query over two streams; ``trigger`` as for ``DataStreamWriter.trigger``."""
        totals = daily_billing(billing_lines(laskut, kaynnit))
        return (
            totals.writeStream.outputMode("update")
            .foreachBatch(self._write_updates)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def _write_updates(self, changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, self.updates, batch_id)

    def result(self) -> DataFrame:
        """Current daily totals: for each source and day, the row of the last batch that changed it."""
        u = read_batches(self.spark, self.updates, DAILY_BILLING_SCHEMA)
        latest = u.groupBy("lahde", "pvm").agg(
            F.max_by(F.struct("lines", "euros", "credit_lines"), BATCH_ID).alias("v")
        )
        return latest.select("lahde", "pvm", "v.lines", "v.euros", "v.credit_lines")


def run_daily_billing(spark: SparkSession, laskut: StreamSource, kaynnit: StreamSource, state_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file that has arrived so far (resuming from the checkpoint) and return the current totals."""
    stream = DailyBillingStream(spark, state_dir)
    query = stream.start(
        read_table_stream(spark, "laskut", laskut, max_files_per_trigger),
        read_table_stream(spark, "kaynnit", kaynnit, max_files_per_trigger),
    )
    query.awaitTermination()
    return stream.result()
