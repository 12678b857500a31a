"""Billing and result rows as they arrive, stored as tables of their own and split by year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refertrail.functions import days
from refertrail.streaming.landing import LandedTable
from refertrail.streaming.sources import StreamSource, read_raw_stream, stored_schema

TABLES = ("laskut", "kaynnit", "tulos")
YEAR = "vuosi"


def landed_table(spark: SparkSession, table: str, source: StreamSource, state_dir: str) -> LandedTable:
    """The landed copy of ``table``: all its columns unchanged, and the year of ``pvm`` (NULL without one)."""
    return LandedTable(spark, f"{state_dir.rstrip('/')}/{table}", stored_schema(spark, table, source), YEAR)


def land_sources(spark: SparkSession, streams: dict[str, StreamSource], state_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Lands every file that has arrived so far, resuming from the checkpoints, and returns what each year holds.

    (source, vuosi, rows, euros, files): ``euros`` sums ``m_mk`` where the table has it; ``files`` are the data files that
    a reader of the year opens.
    """
    tables, queries = {}, []
    for name, source in streams.items():
        landed = tables[name] = landed_table(spark, name, source, state_dir)
        rows = read_raw_stream(spark, name, source, max_files_per_trigger).withColumn(YEAR, days.year_of("pvm"))
        queries.append(rows.writeStream.foreachBatch(landed.append).option("checkpointLocation", f"{landed.root}/checkpoint")
                       .trigger(availableNow=True).start())
    for q in queries:
        q.awaitTermination()

    def held(name: str, landed: LandedTable) -> DataFrame:
        df = landed.read()
        euros = F.sum(F.coalesce("m_mk", F.lit(0))) if "m_mk" in df.columns else F.lit(None)
        return df.withColumn("file", F.input_file_name()).groupBy(YEAR).agg(
            F.count(F.lit(1)).alias("rows"), euros.cast("decimal(32,2)").alias("euros"), F.count_distinct("file").cast("int").alias("files"),
        ).select(F.lit(name).alias("source"), YEAR, "rows", "euros", "files")

    return reduce(DataFrame.unionByName, [held(n, t) for n, t in tables.items()])
