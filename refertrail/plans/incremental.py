"""The BI rollups brought up to date by redoing only the years that changed source rows touch.

Each run takes a fingerprint of the source rows behind every year of a rollup:
their number and the sum of their hashes, in which added, changed, removed and repeated rows
all show. Years whose fingerprint differs from that of the last run are computed anew,
from the source rows of these years alone. All others keep their files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refertrail import params
from refertrail.functions import days
from refertrail.operators import rollups
from refertrail.params import DayWindow
from refertrail.plans import jobs
from refertrail.plans.pipelines import IMAGING_TABLES, LAB_TABLES, LoadPipeline
from refertrail.sources.schema_check import require_sources
from refertrail.sources.tables import Sources

#: The groups of source rows that each rollup depends on.
DEPENDS_ON = {
    "lab_rollup_used": ("visits", "payers", "used tests"),
    "lab_rollup_unused": ("visits", "unused tests"),
    "imaging_rollup": ("visits", "payers", "imaging"),
}
_FINGERPRINT = "kind string, vuosi int, rows long, hash decimal(38,0)"


def _kind(kind: str, rows: DataFrame, year: Column, *more: Column) -> DataFrame:
    """(kind, vuosi, h): a hash of each row. It skips nulls, so it also takes which values are null."""
    values = [*[F.col(c) for c in rows.columns], *more]
    return rows.select(F.lit(kind).alias("kind"), year.alias("vuosi"), F.xxhash64(F.lit(kind), *values, *[v.isNull() for v in values]).alias("h"))


def fingerprints(src: Sources, window: DayWindow) -> DataFrame:
    """(kind, vuosi, rows, hash) of the source rows behind the rollups of each year in ``window``.

    A day after the end of the window is hashed as such, since rows count from the run on whose window has reached them.
    """
    t = src.table
    year = lambda day: days.year_of(day)
    due = lambda day: F.col(day) <= window.upper
    billed = t("laskut").select("nro", "koodi", "pvm").unionByName(t("kaynnit").select("nro", "koodi", "pvm"))
    billed = billed.select("nro", "koodi", year("pvm").alias("vuosi"))
    prices = t("palkkiot").select("koodi", "tunnus")
    paid = billed.select("nro", "vuosi").distinct().join(t("maksut"), "nro")
    studies = t("rad_tutkimus").select("guid", "koodi", "kuv_pvm").join(prices, "koodi", "left")
    reports = t("lausunto").join(studies, "guid", "left")
    used = F.col("lahete").isin("V", "N")
    rows = [
        *[_kind("visits", t(name).withColumn("table", F.lit(name)), year(day), due(day))
          for name, day in (("aika", "pvm"), ("laskut", "pvm"), ("kaynnit", "pvm"), ("kertomusdiagnoosit", "pvm_xxx"))],
        _kind("visits", billed.select("koodi", "vuosi").distinct().join(prices, "koodi"), F.col("vuosi")),
        _kind("payers", paid, F.col("vuosi"), due("pvm")),
        _kind("used tests", t("tulos").where(used), year("pvm"), due("pvm")),
        _kind("unused tests", t("tulos").where(F.col("lahete") == "L"), year("l_pvm"), due("pvm")),
        _kind("imaging", reports, F.explode(F.array_distinct(F.array(year("lah_pvm"), F.when(F.col("kuv_pvm") > 0, year("kuv_pvm"))))),
              due("pvm"), due("kuv_pvm")),
    ]
    first, last = (jobs.year_of_day(d) for d in (window.min_day, window.upper))
    return (
        reduce(DataFrame.unionByName, rows).where(F.col("vuosi").between(first, last))
        .groupBy("kind", "vuosi").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("h").cast("decimal(20,0)")).cast("decimal(38,0)").alias("hash"))
    )


def _days_of(day: str, years: Iterable[int]) -> Column:
    """The day lies in one of ``years``, as ranges that a scan can use."""
    first = lambda y: params.day_number(dt.date(y, 1, 1))
    return reduce(or_, [F.col(day).between(first(y), first(y + 1) - 1) for y in years])


def _of_years(src: Sources, years: set[int]) -> Sources:
    """The sources without rows that can't matter for visits in ``years``."""
    frames = {t: src.table(t).where(_days_of(day, years))
              for t, day in (("aika", "pvm"), ("laskut", "pvm"), ("kaynnit", "pvm"), ("kertomusdiagnoosit", "pvm_xxx"))}
    frames["tulos"] = src.table("tulos").where(_days_of("pvm", years) | _days_of("l_pvm", years))
    rest = {t: src.table(t) for t in ("maksut", "palkkiot", "lausunto", "rad_tutkimus")}
    return Sources(src.spark, src.base, frames | rest)


def _stored(src: Sources, path: str) -> dict[tuple[str, int], tuple]:
    """Fingerprints of the last run, one for each kind of rows and year."""
    try:
        return {(r.kind, r.vuosi): (r.rows, r.hash) for r in src.spark.read.schema(_FINGERPRINT).parquet(path).collect()}
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}


def _store(src: Sources, path: str, found: dict[tuple[str, int], tuple]) -> None:
    rows = [(*key, *value) for key, value in found.items()]
    src.spark.createDataFrame(rows, _FINGERPRINT).coalesce(1).write.mode("overwrite").parquet(path)


def incremental_referral_load_job(
    src: Sources, output_dir: str, min_day: int = params.LOAD_WINDOW.min_day, as_of: int | None = None,
) -> DataFrame:
    """Lab and imaging rollups for the BI tool, with only those years computed that source rows have changed since the last run.

    Returns (rollup, vuosi, rows, kaynti_summa, lahetteen_summa, rewritten) for every year of the tables, which lie
    under ``output_dir`` in a folder named for the sources and ``min_day``. Fingerprints of years that are being rewritten are
    dropped first and stored last, so a run after a stop does them again.
    """
    require_sources(src, tuple(dict.fromkeys(LAB_TABLES + IMAGING_TABLES)))
    window = DayWindow(min_day, params.today_day_number() if as_of is None else as_of)
    out = f"{output_dir.rstrip('/')}/incremental_referral_load/{jobs.run_tag('incremental', src.base, min_day)}"
    known = _stored(src, f"{out}/fingerprints")
    now = {(r.kind, r.vuosi): (r.rows, r.hash) for r in fingerprints(src, window).collect()}
    changed = {key for key in known.keys() | now.keys() if known.get(key) != now.get(key)}
    redo = {name: {y for kind, y in changed if kind in kinds} for name, kinds in DEPENDS_ON.items()}
    years = set().union(*redo.values())
    if years:
        _store(src, f"{out}/fingerprints", {key: value for key, value in known.items() if key not in changed})
        some = _of_years(src, years)
        with jobs.staged(src.spark, LoadPipeline(some, window).visits_with_payers, out) as visits:
            def write(name: str) -> None:
                p = LoadPipeline(some, window)
                p.visits_with_diagnosis = p.visits_with_payers = visits.where(_days_of("pvm", redo[name]))
                jobs.write_years(_rollup(name, p), f"{out}/{name}", redo[name])

            # Together, so that one rollup uses the cores that the last tasks of another's stage leave idle.
            with ThreadPoolExecutor(len(redo)) as pool:
                list(pool.map(write, [name for name, own in redo.items() if own]))
        _store(src, f"{out}/fingerprints", now)

    def summary(name: str) -> DataFrame:
        return src.spark.read.parquet(f"{out}/{name}").groupBy("vuosi").agg(
            F.count(F.lit(1)).alias("rows"), *[F.sum(c).cast("decimal(38,4)").alias(c) for c in ("kaynti_summa", "lahetteen_summa")],
        ).select(F.lit(name).alias("rollup"), "vuosi", "rows", "kaynti_summa", "lahetteen_summa",
                 F.col("vuosi").isin(sorted(redo[name])).alias("rewritten"))

    return reduce(DataFrame.unionByName, map(summary, DEPENDS_ON))


def _rollup(name: str, p: LoadPipeline) -> DataFrame:
    if name == "lab_rollup_used":
        return rollups.lab_rollup(p.lab_attribution_used)
    if name == "lab_rollup_unused":
        return rollups.lab_rollup_unused(p.lab_attribution_unused)
    return rollups.imaging_rollup(p.imaging_attribution)
