"""Weekly chat euros kept current while billing and result rows arrive as streams.

Invoice lines, visit billing rows and lab result rows come in as one tagged
stream (visits and the doctor register are tables). Every micro-batch

1. records the measurement codes its result rows reveal, in a small table
   per batch, and finds the days whose weekly figures can change: a billing
   or result row of day d touches visits of day d and, through the next-day
   band, of day d-1; a code that becomes a measurement code in this batch
   touches every earlier day it was seen on (only then are earlier result
   rows read);
2. lands its rows in one table for each source, split by 32-day blocks of the
   row's day, so these hold all input so far, each batch once and in few files, and
   a day range reads only the blocks it overlaps;
3. recomputes the chat attribution over the days of the touched weeks (plus
   the day after each, for the band), with the measurement codes of all
   batches so far, and writes the rows of those weeks, together with the list
   of them. Weeks between two touched ones are neither read nor rewritten.

The current table takes, for each week, the rows of the last batch that
covered it. Late rows, such as credit lines months after their day, simply
make their old weeks touched again. Because every batch output is keyed by
batch id and the query keeps a checkpoint, a restarted query resumes at its
last committed batch and no row is counted twice.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from refertrail import params
from refertrail.functions import codes, days
from refertrail.operators import lab, rollups
from refertrail.params import DayWindow
from refertrail.plans.pipelines import ChatPipeline
from refertrail.sources.tables import SCHEMAS, Sources
from refertrail.streaming.batches import BATCH_ID, read_batches, write_batch
from refertrail.streaming.landing import LandedTable
from refertrail.streaming.sources import StreamSource, read_table_stream, rows_of, tagged_union

CHAT_STREAM_TABLES = ("laskut", "kaynnit", "tulos")

# Version of the folder layout under the state folder; a new layout starts a new state.
STATE_LAYOUT = 3

COVERED_WEEK_SCHEMA = T.StructType([T.StructField("vuosi", T.IntegerType()), T.StructField("viikko", T.IntegerType())])

# Columns and types of the weekly chat table.
CHAT_WEEKLY_SCHEMA = T.StructType([
    T.StructField("aikalaji", T.StringType()),
    T.StructField("vuosi", T.IntegerType()),
    T.StructField("viikko", T.IntegerType()),
    T.StructField("kaynti_summa", T.DecimalType(32, 2)),
    T.StructField("lahetteen_summa", T.DecimalType(32, 2)),
    T.StructField("kokonais_summa", T.DecimalType(33, 2)),
    T.StructField("kayntien_lkm", T.LongType()),
    T.StructField("tehdyt_lahetteet", T.LongType()),
    T.StructField("kaytetyt_lahetteet", T.LongType()),
])


def _as_weekly_schema(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CHAT_WEEKLY_SCHEMA.fields])


def _table_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in SCHEMAS[table]])


# Landed rows are partitioned by blocks of this many days, so a recompute
# for a day range reads only the blocks that overlap it.
DAY_BLOCK_DAYS = 32
DAY_BLOCK = "day_block"

_CODE_SCHEMA = T.StructType([T.StructField("tns_norm", T.StringType())])


def day_block(day) -> F.Column:
    return F.floor(F.col(day) / DAY_BLOCK_DAYS).cast("int")


def touched_days(new_rows: dict[str, DataFrame], recoded_rows: DataFrame | None) -> DataFrame:
    """Visit days whose chat figures can change after a batch (column ``pvm``).

    ``new_rows`` are the batch's rows per table; ``recoded_rows`` are earlier
    result rows whose test code the batch turned into a measurement code.
    """
    all_days = new_rows[CHAT_STREAM_TABLES[0]].select("pvm")
    extra = [new_rows[t].select("pvm") for t in CHAT_STREAM_TABLES[1:]]
    if recoded_rows is not None:
        extra.append(recoded_rows.select("pvm"))
    for d in extra:
        all_days = all_days.unionByName(d)
    return all_days.select(F.explode(F.array(F.col("pvm"), F.col("pvm") - 1)).alias("pvm"))


def touched_weeks(spark: SparkSession, window: DayWindow, touched: DataFrame, week_start: str) -> DataFrame:
    """(vuosi, viikko, pvm): every day inside ``window`` of the weeks that hold a touched day."""
    calendar = (
        spark.range(window.min_day, window.upper + 1)
        .select(F.col("id").cast("int").alias("pvm"))
        .select(days.year_of("pvm").alias("vuosi"), days.week_of("pvm", week_start).alias("viikko"), "pvm")
    )
    weeks = calendar.join(touched.distinct(), "pvm", "left_semi").select("vuosi", "viikko").distinct()
    return calendar.join(weeks, ["vuosi", "viikko"], "left_semi")


def day_runs(found: Iterable[int]) -> list[tuple[int, int]]:
    """First and last day of each unbroken run of days."""
    runs: list[tuple[int, int]] = []
    for day in sorted(found):
        if runs and day == runs[-1][1] + 1:
            runs[-1] = (runs[-1][0], day)
        else:
            runs.append((day, day))
    return runs


class ChatWeeklyStream:
    """Streaming chat_weekly with its landed input, outputs and checkpoint under ``state_dir``.

    ``static_dir`` holds the tables that are not streamed: visits (``aika``)
    and the doctor register (``eres_vrk_toimikortti``).
    """

    def __init__(self, spark: SparkSession, static_dir: str, state_dir: str,
                 window: DayWindow = params.CHAT_WINDOW, week_start: str = params.SUNDAY):
        self.spark = spark
        self.static_dir = static_dir
        self.window = DayWindow(window.min_day, window.upper)
        self.week_start = week_start
        root = state_dir.rstrip("/")
        self.landed = {t: LandedTable(spark, f"{root}/landed/{t}", _table_schema(t), DAY_BLOCK) for t in CHAT_STREAM_TABLES}
        self.codes = f"{root}/measurement_codes"
        self.weekly = f"{root}/weekly"
        self.covered = f"{root}/covered"
        self.checkpoint = f"{root}/checkpoint"

    def start(self, tagged: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Start the query over a tagged stream of the three tables (see ``tagged_union``)."""
        return (
            tagged.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new_rows = {t: rows_of(batch, t) for t in CHAT_STREAM_TABLES}

        # The measurement code set only grows; keep each batch's codes so that
        # finding codes new in this batch never rescans earlier result rows.
        write_batch(lab.non_billable_codes(new_rows["tulos"]), self.codes, batch_id)
        codes_so_far = read_batches(self.spark, self.codes, _CODE_SCHEMA, batch_id)
        earlier = codes_so_far.where(F.col(BATCH_ID) < batch_id).select("tns_norm")
        new_codes = codes_so_far.where(F.col(BATCH_ID) == batch_id).select("tns_norm").join(
            earlier, "tns_norm", "left_anti"
        )
        recoded = None
        if batch_id > 0 and not new_codes.isEmpty():
            recoded = (
                self.landed["tulos"].read()
                .withColumn("tns_norm", codes.normal_form("tns"))
                .join(new_codes, "tns_norm", "left_semi")
            )

        w = self.window
        # At most one row for each day of the window.
        week_days = touched_weeks(self.spark, w, touched_days(new_rows, recoded), self.week_start).collect()
        for t, rows in new_rows.items():
            self.landed[t].append(rows.withColumn(DAY_BLOCK, day_block("pvm")), batch_id)
        batch.unpersist()
        if not week_days:
            return
        runs = day_runs(r["pvm"] for r in week_days)

        def in_runs(more: int = 0) -> F.Column:
            return reduce(or_, [F.col("pvm").between(lo, hi + more) for lo, hi in runs])

        # Rows of the day after a run hold next-day referrals of its last visits.
        blocks = sorted({day // DAY_BLOCK_DAYS for lo, hi in runs for day in range(lo, hi + 2)})
        frames = {
            t: self.landed[t].read().where(F.col(DAY_BLOCK).isin(blocks) & in_runs(1)).drop(DAY_BLOCK)
            for t in CHAT_STREAM_TABLES
        }
        frames["aika"] = Sources(self.spark, self.static_dir).table("aika").where(in_runs())
        pipeline = ChatPipeline(
            Sources(self.spark, self.static_dir, frames=frames), DayWindow(runs[0][0], min(runs[-1][1] + 1, w.upper))
        )
        pipeline.non_billable_codes = codes_so_far.select("tns_norm").distinct()
        weekly = _as_weekly_schema(rollups.chat_weekly(pipeline.pairs, self.week_start))
        weeks = self.spark.createDataFrame(
            sorted({(r["vuosi"], r["viikko"]) for r in week_days}), COVERED_WEEK_SCHEMA
        )
        write_batch(weekly, self.weekly, batch_id)
        write_batch(weeks, self.covered, batch_id)

    def result(self) -> DataFrame:
        """Current weekly table: each week from the last batch that covered it."""
        covered = read_batches(self.spark, self.covered, COVERED_WEEK_SCHEMA)
        latest = covered.groupBy("vuosi", "viikko").agg(F.max(BATCH_ID).alias(BATCH_ID))
        weekly = read_batches(self.spark, self.weekly, CHAT_WEEKLY_SCHEMA)
        return weekly.join(latest, ["vuosi", "viikko", BATCH_ID], "left_semi").select(*CHAT_WEEKLY_SCHEMA.fieldNames())


def run_chat_weekly(spark: SparkSession, streams: dict[str, StreamSource], static_dir: str, state_dir: str,
                    window: DayWindow = params.CHAT_WINDOW, week_start: str = params.SUNDAY,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file that has arrived so far (resuming from the checkpoint) and return the current table.

    ``streams`` names the stream source of each of ``laskut``, ``kaynnit`` and ``tulos``.
    """
    tagged = tagged_union({
        t: read_table_stream(spark, t, streams[t], max_files_per_trigger) for t in CHAT_STREAM_TABLES
    })
    stream = ChatWeeklyStream(spark, static_dir, state_dir, window, week_start)
    stream.start(tagged).awaitTermination()
    return stream.result()
