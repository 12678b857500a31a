"""Source tables read as append-only streams of Parquet files.

A stream source is a folder that new Parquet files are added to, optionally
narrowed to the file names that match a glob (so a folder holding several
tables as ``<table>.parquet`` files can feed one stream per table). Rows are
validated against the declared schema of their table, as batch reads are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refertrail.sources.tables import SCHEMAS, conform, table_path

# Column of a tagged stream that names the table a row came from.
TABLE_TAG = "source_table"


@dataclass(frozen=True)
class StreamSource:
    """Folder that new files of one table arrive in; ``file_glob`` narrows it to matching file names."""

    folder: str
    file_glob: str | None = None

    @classmethod
    def of_table(cls, spark: SparkSession, base: str, table: str) -> StreamSource:
        """``<base>/<table>.parquet`` as the batch readers take it: one file, or a folder of part files.

        Raises ``FileNotFoundError`` if there is neither.
        """
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base, table))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            raise FileNotFoundError(table_path(base, table))
        if fs.getFileStatus(path).isDirectory():
            return cls(table_path(base, table))
        return cls(base, f"{table}.parquet")


def _declared_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in SCHEMAS[table]])


def _reader(spark: SparkSession, source: StreamSource, streaming: bool):
    r = spark.readStream if streaming else spark.read
    return r.option("pathGlobFilter", source.file_glob) if source.file_glob else r


def stored_schema(spark: SparkSession, table: str, source: StreamSource) -> T.StructType:
    """Schema of the files already in the folder, or the declared schema while it is empty."""
    try:
        return _reader(spark, source, streaming=False).parquet(source.folder).schema
    except AnalysisException as e:
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return _declared_schema(table)


def read_table_stream(
    spark: SparkSession, table: str, source: StreamSource, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of validated rows of ``table``; each micro-batch takes at most ``max_files_per_trigger`` new files."""
    return conform(read_raw_stream(spark, table, source, max_files_per_trigger), table)


def read_raw_stream(
    spark: SparkSession, table: str, source: StreamSource, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of the rows of ``table`` as they are stored, with all their columns."""
    r = _reader(spark, source, streaming=True).schema(stored_schema(spark, table, source))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(source.folder)


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of rows from several tables.

    Column ``source_table`` names the table of each row and one struct column
    per table holds its values (NULL for the other tables), so a single
    query, with one checkpoint, sees the tables' rows in the same micro-batches.
    """
    names = list(streams)
    row_types = {n: T.StructType(streams[n].schema.fields) for n in names}
    parts = []
    for name, df in streams.items():
        cols = [F.lit(name).alias(TABLE_TAG)]
        for other in names:
            if other == name:
                cols.append(F.struct(*[F.col(c) for c in df.columns]).alias(other))
            else:
                cols.append(F.lit(None).cast(row_types[other]).alias(other))
        parts.append(df.select(*cols))
    return reduce(DataFrame.unionByName, parts)


def rows_of(tagged: DataFrame, table: str) -> DataFrame:
    """The rows of ``table`` in a tagged batch, with the table's own columns."""
    return tagged.where(F.col(TABLE_TAG) == table).select(f"{table}.*")
