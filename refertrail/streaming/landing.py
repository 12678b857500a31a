"""Stream rows landed in tables that stay fast to read.

A landed table consists of units: folders of Parquet files that never change once
written. Numbered lists say which units make up the table. A micro-batch writes its
rows as new units, merges small units of a partition into a larger one where there
are too many files, and then publishes both at once with a new list. A reader takes the newest list, so
it sees whole batches, each once, also while files are being merged.

Merged units stay while a reader uses a list that names them. A batch that was
published before a stop is skipped when the stream repeats it; one that wasn't leaves
files that no list names.
"""

from __future__ import annotations

import math
import time
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A partition keeps at most MANY_FILES files, or one per FULL_BYTES if that is more.
MANY_FILES, FULL_BYTES = 8, 128 << 20
#: Seconds after which a reader that never said it ended is taken for lost.
LOST_READER = 24 * 3600
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Unit:
    """One partition's rows of one write: ``folder`` under the table's data, its number of files and their bytes."""

    folder: str
    part: str
    files: int
    size: int


UNITS = "folder string, part string, files int, size long"


class LandedTable:
    """A table under ``root`` with the columns of ``schema``, partitioned by the integer column ``by``. One stream writes it."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, by: str):
        self.spark, self.root, self.by = spark, root.rstrip("/"), by
        self.schema = T.StructType([*schema.fields, T.StructField("unit", T.StringType()), T.StructField(by, T.IntegerType())])
        self._made: dict[str, int] = {}  # folders that this run wrote and the list that no longer names them, 0 if the newest does

    # ---- files

    def _path(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def _files(self):
        return self._path().getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, pattern: str) -> list[tuple[str, str, int, int]]:
        """(folder, name, bytes, time) of what matches ``pattern``."""
        found = self._files().globStatus(self._path(pattern)) or []
        return [(s.getPath().getParent().getName(), s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in found]

    # ---- lists

    def newest(self) -> tuple[int, int, list[Unit]]:
        """(number, last batch, units) of the newest list; (0, -1, []) before the first batch."""
        # Spark writes _SUCCESS when all of a list is there.
        lists = [tuple(map(int, folder.split("-"))) for folder, *_ in self._names("lists/*/_SUCCESS")]
        if not lists:
            return 0, -1, []
        number, batch = max(lists)
        rows = self.spark.read.schema(UNITS).json(f"{self.root}/lists/{number}-{batch}").collect()
        return number, batch, [Unit(*r) for r in rows]

    def _publish(self, number: int, batch: int, units: list[Unit]) -> None:
        name = f"lists/{number}-{batch}"
        rows = [(u.folder, u.part, u.files, u.size) for u in units]
        self.spark.createDataFrame(rows, UNITS).coalesce(1).write.mode("overwrite").json(f"{self.root}/{name}")
        self._made[name] = 0

    # ---- reading

    def _frame(self, units: list[Unit]) -> DataFrame:
        if not units:
            return self.spark.createDataFrame([], self.schema).drop("unit")
        paths = [f"{self.root}/data/{u.folder}" for u in units]
        return self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data").parquet(*paths).drop("unit")

    def read(self) -> DataFrame:
        """All rows published so far. Use ``reading`` where the stream may merge files before the rows are read."""
        return self._frame(self.newest()[2])

    @contextmanager
    def reading(self) -> Iterator[DataFrame]:
        """All rows published so far; their files stay until the block ends."""
        while True:
            number, _, units = self.newest()
            sign = self._path("readers", f"{number}-{uuid.uuid4().hex}")
            self._files().create(sign).close()
            if self.newest()[0] == number:  # else its files may be gone already
                break
            self._files().delete(sign, False)
        try:
            yield self._frame(units)
        finally:
            self._files().delete(sign, False)

    # ---- writing

    def _store(self, rows: DataFrame) -> list[Unit]:
        """``rows`` as new units, one for each partition."""
        name = f"unit={uuid.uuid4().hex}"
        rows.write.partitionBy(self.by).parquet(f"{self.root}/data/{name}")
        sizes = defaultdict(list)
        for folder, _, size, _ in self._names(f"data/{name}/{self.by}=*/part-*"):
            sizes[folder].append(size)
        units = [Unit(f"{name}/{folder}", folder.split("=")[1], len(s), sum(s)) for folder, s in sizes.items()]
        self._made |= {f"data/{u.folder}": 0 for u in units}
        return units

    def _merged(self, parts: dict[str, list[Unit]]) -> list[Unit]:
        """The units of all partitions, the smallest merged where a partition has too many files. One write merges all."""
        kept: list[Unit] = []
        small: list[Unit] = []
        files: dict[str, int] = {}
        for part, units in parts.items():
            most = max(MANY_FILES, math.ceil(sum(u.size for u in units) / FULL_BYTES))
            units, total, some = sorted(units, key=lambda u: u.size), sum(u.files for u in units), 0
            while total > most and some < len(units):
                some += 1
                files[part] = math.ceil(sum(u.size for u in units[:some]) / FULL_BYTES)
                # Half as many files as allowed leave room, so that not every batch merges the same rows again.
                if total - sum(u.files for u in units[:some]) + files[part] <= most // 2:
                    break
            small, kept = small + units[:some], kept + units[some:]
        if small:
            rows = self._frame(small)
            own = F.coalesce(F.col(self.by).cast("string"), F.lit(NO_VALUE))
            share = F.pmod(F.xxhash64(*rows.columns), F.create_map(*[F.lit(x) for pair in files.items() for x in pair])[own])
            kept += self._store(rows.repartition(sum(files.values()), self.by, share))
        return kept

    def append(self, rows: DataFrame, batch: int) -> None:
        """Publishes the rows of micro-batch ``batch``, unless an earlier run has done so."""
        number, last, before = self.newest()
        if batch <= last:
            return
        # Spark evens out the partitions of a rebalanced frame, so a year with most rows gets several files.
        parts = defaultdict(list)
        for u in [*before, *self._store(rows.hint("rebalance", self.by))]:
            parts[u.part].append(u)
        after = self._merged(parts)
        self._publish(number + 1, batch, after)
        self._delete_unused(number + 1, {f"data/{u.folder}" for u in after} | {f"lists/{number + 1}-{batch}"})

    def _delete_unused(self, number: int, used: set[str]) -> None:
        """Deletes what this run wrote, list ``number`` has replaced, and no reader of an earlier list needs."""
        for folder, replaced in self._made.items():
            if folder not in used and not replaced:
                self._made[folder] = number
        now = time.time() * 1000
        readers = [int(name.split("-")[0]) for _, name, _, begun in self._names("readers/*") if now - begun < LOST_READER * 1000]
        oldest = min(readers, default=number)
        for folder in [f for f, replaced in self._made.items() if 0 < replaced <= oldest]:
            self._files().delete(self._path(folder), True)
            del self._made[folder]
