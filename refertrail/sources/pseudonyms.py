"""Copies of the source tables in which pseudonyms stand for patients.

A pseudonym is a keyed hash of the patient id, so equal ids stay equal across
tables and runs, and nobody without the secret can find a patient by trying out
ids. The secret goes to the workers inside a function, never as a value in a plan,
so neither outputs nor plans nor event logs show it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refertrail.functions import codes
from refertrail.sources.tables import Sources

#: Tables with patients.
PATIENT_TABLES = ("aika", "laskut", "kaynnit", "tulos", "kertomusdiagnoosit", "lausunto")
LEAST_SECRET = 16


def pseudonym_of(secret: str) -> Callable[[str], str]:
    """The pseudonym of a patient id: 128 bits in hexadecimal, which never contain the id itself. Blank ids stay."""
    if len(secret) < LEAST_SECRET:
        raise ValueError(f"the secret needs at least {LEAST_SECRET} characters")
    key = hashlib.sha256(secret.encode()).digest()

    def pseudonym(patient: str) -> str:
        attempt = 0
        while patient.strip(" "):
            found = hashlib.blake2b(patient.encode(), digest_size=16, key=key, salt=attempt.to_bytes(8, "big")).hexdigest()
            if patient not in found:
                return found
            attempt += 1  # a very short id may stand in a hash by chance
        return patient
    return pseudonym


def with_pseudonyms(df: DataFrame, secret: str, patient: str = "ht") -> DataFrame:
    """``df`` with a pseudonym for every patient id, all else unchanged.

    NULL, blank and sentinel ids name no patient and stay, as reports filter on them.
    """
    pseudonym = pseudonym_of(secret)

    @F.pandas_udf("string")
    def pseudonyms(ids: pd.Series) -> pd.Series:
        return ids.map({i: pseudonym(i) for i in ids.dropna().unique()})

    c = F.col(patient)
    return df.withColumn(patient, F.when(codes.known_patient(c), pseudonyms(c)).otherwise(c))


def pseudonymised(src: Sources, secret: str) -> dict[str, DataFrame]:
    """The tables with patients as they are stored, but with pseudonyms."""
    return {t: with_pseudonyms(src.raw(t), secret) for t in PATIENT_TABLES}
