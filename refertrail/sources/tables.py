"""Source tables: declared schemas and a validating reader.

Each source is one Parquet dataset named ``<table>.parquet`` under a base
path. Columns are matched case-insensitively. A column that is missing, or
whose stored type does not convert to the declared type without loss, stops
the run before any stage is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


# Declared schema of each source table: name -> ordered (column, type) pairs.
SCHEMAS: dict[str, tuple[tuple[str, T.DataType], ...]] = {
    "aika": (("ptr", _L), ("lkri", _S), ("ht", _S), ("pvm", _I), ("etns", _S), ("laji", _S)),
    "laskut": (
        ("lkri", _S), ("l_hlo", _S), ("nro", _L), ("ht", _S), ("pvm", _I), ("koodi", _S),
        ("lkm", _dec(10, 2)), ("hinta", _dec(10, 2)), ("m_mk", _dec(12, 2)), ("aika", _I),
    ),
    "kaynnit": (
        ("hlo", _S), ("l_hlo", _S), ("nro", _L), ("ht", _S), ("pvm", _I), ("koodi", _S),
        ("mk", _dec(12, 2)), ("m_mk", _dec(12, 2)),
    ),
    "tulos": (
        ("ptr", _L), ("hlo", _S), ("ht", _S), ("pvm", _I), ("l_pvm", _I), ("lahete", _S),
        ("tns", _S), ("ryhma", _S),
    ),
    "maksut": (("nro", _L), ("tns", _S), ("pvm", _I)),
    "palkkiot": (("koodi", _S), ("tunnus", _S)),
    "tuotekulut": (("koodi", _S), ("kulu", _dec(10, 2))),
    "eres_vrk_toimikortti": (("hlo", _S), ("erikoisala", _S)),
    "kertomusdiagnoosit": (("ht", _S), ("pvm_xxx", _I), ("hlo_xxx", _S), ("dg_koodi", _S)),
    "lausunto": (("guid", _S), ("lah_tri", _S), ("ht", _S), ("lah_pvm", _I), ("pvm", _I)),
    "rad_tutkimus": (("guid", _S), ("koodi", _S), ("kuv_pvm", _I)),
}

_INT_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


class SourceSchemaError(ValueError):
    """A source table lacks a needed column or stores it in a lossy type."""


def converts_without_loss(actual: T.DataType, expected: T.DataType) -> bool:
    """True if every value of ``actual`` is representable in ``expected``."""
    if actual == expected:
        return True
    if isinstance(expected, T.StringType):
        return isinstance(actual, (T.StringType, T.VarcharType, T.CharType))
    if isinstance(expected, (T.IntegerType, T.LongType)):
        if type(actual) in _INT_DIGITS:
            return _INT_DIGITS[type(actual)] <= _INT_DIGITS[type(expected)]
        return False
    if isinstance(expected, T.DecimalType):
        if isinstance(actual, T.DecimalType):
            return actual.scale <= expected.scale and (
                actual.precision - actual.scale <= expected.precision - expected.scale
            )
        if type(actual) in _INT_DIGITS:
            return _INT_DIGITS[type(actual)] <= expected.precision - expected.scale
        return False
    return False


def column_report(df: DataFrame, table: str) -> list[tuple[str, str | None, bool, bool]]:
    """(column, stored name, present, type_ok) for every declared column of ``table``."""
    stored = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for name, expected in SCHEMAS[table]:
        f = stored.get(name)
        present = f is not None
        ok = present and converts_without_loss(f.dataType, expected)
        out.append((name, f.name if present else None, present, ok))
    return out


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` onto the declared schema of ``table`` or raise SourceSchemaError."""
    report = column_report(df, table)
    bad = [(c, p, ok) for c, _, p, ok in report if not ok]
    if bad:
        detail = ", ".join(f"{c} ({'mistyped' if p else 'missing'})" for c, p, _ in bad)
        raise SourceSchemaError(f"source table {table!r} cannot be used: {detail}")
    cols = []
    for (name, expected), (_, stored, _, _) in zip(SCHEMAS[table], report):
        c = F.col(f"`{stored}`")
        if df.schema[stored].dataType != expected:
            c = c.cast(expected)
        cols.append(c.alias(name))
    return df.select(*cols)


def table_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


class Sources:
    """Lazily read, validated source tables under one base path.

    ``table(name)`` returns the same DataFrame object on every call, so stages
    that share a source share its scan.

    ``frames`` may supply some tables as DataFrames instead (for example rows
    landed from a stream); they are validated like tables read from ``base``.
    """

    def __init__(self, spark: SparkSession, base: str, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._given = dict(frames or {})
        self._frames: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table in self._given:
            return self._given[table]
        return self.spark.read.parquet(table_path(self.base, table))

    def table(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = conform(self.raw(table), table)
        return self._frames[table]

    def check(self, *tables: str) -> None:
        """Validate the schemas of ``tables`` (raises SourceSchemaError)."""
        for t in tables:
            self.table(t)
