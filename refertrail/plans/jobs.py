"""Whole jobs: raw sources in, rollup tables written, the headline table returned.

Each job

* validates every source table it reads against the declared schema before
  planning anything, and stops with ``SourceSchemaError`` otherwise;
* computes a stage that several outputs read once, and writes it to a new
  folder (in the cluster's ``spark.checkpoint.dir`` when one is named, else
  under the output folder), which it deletes when the outputs are written; a
  lost executor re-reads files instead of replaying the lineage;
* writes its outputs through Spark's file commit protocol with overwrite
  semantics, so a rerun replaces the same outputs and a run stopped midway
  leaves no partial or doubled rows once rerun. The BI loads are partitioned
  by ``vuosi`` and replace the years of their window, also those that no longer
  have rows; other years stay.

Output folders are named from the job's parameters and sources, so the same
call always lands in the same place.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from refertrail import params
from refertrail.operators import attribution, imaging, ledger, lifecycle, rollups
from refertrail.params import DayWindow
from refertrail.plans.pipelines import CHAT_TABLES, IMAGING_TABLES, LAB_TABLES, LEDGER_TABLES, ChatPipeline, LoadPipeline
from refertrail.session import checkpoint_dir
from refertrail.sources.schema_check import require_sources
from refertrail.sources import pseudonyms
from refertrail.sources.tables import Sources, table_path

CHAT_OUTPUTS = ("chat_weekly", "chat_weekly_used", "chat_weekly_used_value", "chat_weekly_unused_value")
LAB_OUTPUTS = ("lab_rollup_used", "lab_rollup_unused")
IMAGING_OUTPUTS = ("imaging_rollup",)


def run_tag(*parts: object) -> str:
    """Short stable name for one combination of sources and parameters."""
    return hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()[:12]


def default_output_root(spark: SparkSession) -> str:
    """Folder for job outputs when the caller names none: the session's warehouse."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "refertrail")


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


@contextmanager
def staged(spark: SparkSession, df: DataFrame, output_dir: str) -> Iterator[DataFrame]:
    """``df`` written once as Parquet to a new folder and read from there; the folder goes when the block ends."""
    path = _join(checkpoint_dir(spark) or _join(output_dir, "_stage"), f"refertrail-{uuid.uuid4().hex}")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_years(df: DataFrame, path: str, years: Iterable[int]) -> None:
    """Replaces each of ``years``, those without rows too; other years stay."""
    seen = Observation()
    counts = [F.count(F.when(F.col("vuosi") == y, 1)).alias(f"y{y}") for y in years]
    df.observe(seen, *counts).write.mode("overwrite").partitionBy("vuosi").option("partitionOverwriteMode", "dynamic").parquet(path)
    for y in years:
        if not seen.get[f"y{y}"]:
            none = df.sparkSession.createDataFrame([], df.drop("vuosi").schema)
            none.write.mode("overwrite").parquet(_join(path, f"vuosi={y}"))


def _read_years(spark: SparkSession, path: str, columns: list[str], first_year: int, last_year: int) -> DataFrame:
    """Rows of a year-partitioned output within [first_year, last_year], in the original column order."""
    return (
        spark.read.parquet(path)
        .where(F.col("vuosi").between(first_year, last_year))
        .select(*columns)
    )


def year_of_day(day: int) -> int:
    return (params.EPOCH + dt.timedelta(days=day)).year


def _years(window: DayWindow) -> range:
    return range(year_of_day(window.min_day), year_of_day(window.upper) + 1)


def chat_referral_weekly_job(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    window: DayWindow = params.CHAT_WINDOW,
    week_start: str = params.SUNDAY,
) -> DataFrame:
    """Chat visits and their lab referrals, raw sources to four weekly tables.

    Writes ``chat_weekly``, ``chat_weekly_used``, ``chat_weekly_used_value`` and
    ``chat_weekly_unused_value`` under ``output_dir/<run>/`` and returns the
    written ``chat_weekly``.
    """
    src = Sources(spark, source_dir)
    require_sources(src, CHAT_TABLES)
    tag = run_tag("chat", source_dir, window.min_day, window.upper, week_start)
    out = _join(output_dir, "chat_referral_weekly", tag)
    p = ChatPipeline(src, window)
    with staged(spark, p.pairs, output_dir) as pairs:
        used, unused = attribution.used_only(pairs), attribution.unused_only(pairs)
        tables = {
            "chat_weekly": rollups.chat_weekly(pairs, week_start),
            "chat_weekly_used": rollups.chat_weekly(used, week_start),
            "chat_weekly_used_value": rollups.chat_weekly_value(used, "kaytetyt_lahetteet_summa", week_start),
            "chat_weekly_unused_value": rollups.chat_weekly_value(unused, "kayttamattomat_lahetteet_summa", week_start),
        }
        for name, df in tables.items():
            _write(df, _join(out, name))
    return spark.read.parquet(_join(out, "chat_weekly"))


def _load_window(min_day: int, as_of: int | None) -> DayWindow:
    return DayWindow(min_day, as_of if as_of is not None else params.today_day_number())


def lab_referral_load_job(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    min_day: int = params.LOAD_WINDOW.min_day,
    as_of: int | None = None,
) -> DataFrame:
    """Lab referrals for the BI tool: used and unused rollups, partitioned by year.

    Visits with value, diagnosis and payer are built and staged once, then serve both
    attributions. Returns the years of
    ``lab_rollup_used`` this run covers.
    """
    src = Sources(spark, source_dir)
    require_sources(src, LAB_TABLES)
    window = _load_window(min_day, as_of)
    out = _join(output_dir, "lab_referral_load", run_tag("lab", source_dir, min_day))
    p = LoadPipeline(src, window)
    with staged(spark, p.visits_with_payers, output_dir) as visits:
        p.visits_with_diagnosis = p.visits_with_payers = visits
        used = rollups.lab_rollup(p.lab_attribution_used)
        unused = rollups.lab_rollup_unused(p.lab_attribution_unused)
        write_years(used, _join(out, "lab_rollup_used"), _years(window))
        write_years(unused, _join(out, "lab_rollup_unused"), _years(window))
    return _read_years(
        spark, _join(out, "lab_rollup_used"), used.columns, year_of_day(window.min_day), year_of_day(window.upper)
    )


def imaging_referral_load_job(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    min_day: int = params.LOAD_WINDOW.min_day,
    as_of: int | None = None,
    day_owner: str = imaging.REPORT_DAY,
) -> DataFrame:
    """Imaging referrals for the BI tool: one rollup, partitioned by year.

    ``day_owner`` says which row carries the report-day bound of unused
    referrals: the report (default) or the study.
    """
    src = Sources(spark, source_dir)
    require_sources(src, IMAGING_TABLES)
    window = _load_window(min_day, as_of)
    out = _join(output_dir, "imaging_referral_load", run_tag("imaging", source_dir, min_day, day_owner))
    p = LoadPipeline(src, window, imaging_day_owner=day_owner)
    rollup = rollups.imaging_rollup(p.imaging_attribution)
    write_years(rollup, _join(out, "imaging_rollup"), _years(window))
    return _read_years(
        spark, _join(out, "imaging_rollup"), rollup.columns, year_of_day(window.min_day), year_of_day(window.upper)
    )


def visit_referral_value_job(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    min_day: int = params.LOAD_WINDOW.min_day,
    max_day: int | None = None,
) -> DataFrame:
    """Visits, referrals and their euros per doctor, patient and day as a table for the BI tool. A rerun replaces it."""
    src = Sources(spark, source_dir)
    require_sources(src, LEDGER_TABLES)
    path = _join(output_dir, "visit_referral_value", run_tag("ledger", source_dir, min_day))
    _write(ledger.visit_referral_value(*[src.table(t) for t in LEDGER_TABLES], _load_window(min_day, max_day)), path)
    return spark.read.parquet(path)


def referral_lifecycle_job(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    min_day: int = params.LOAD_WINDOW.min_day,
    max_day: int | None = None,
) -> DataFrame:
    """One row per lab or imaging referral, from its visit to result and bill, as a table. A rerun replaces it."""
    src = Sources(spark, source_dir)
    require_sources(src, LEDGER_TABLES)
    path = _join(output_dir, "referral_lifecycle", run_tag("lifecycle", source_dir, min_day))
    _write(lifecycle.referral_lifecycle(*[src.table(t) for t in LEDGER_TABLES], _load_window(min_day, max_day)), path)
    return spark.read.parquet(path)


def pseudonymised_sources_job(spark: SparkSession, source_dir: str, output_dir: str, secret: str) -> DataFrame:
    """Copies the tables with patients to ``output_dir``, with pseudonyms for patient ids, and returns the new visits.

    The copy has the names of the sources. With the tables that hold no patients beside it, every report and job
    runs on it with the same figures. A rerun replaces it.
    """
    src = Sources(spark, source_dir)
    require_sources(src, pseudonyms.PATIENT_TABLES)
    for table, df in pseudonyms.pseudonymised(src, secret).items():
        _write(df, table_path(output_dir, table))
    return Sources(spark, output_dir).table("aika")
