"""Attribution of referrals to visits.

Chat visits pair with lab referrals of the same patient made that day or the
next (a band join). Lab and imaging referrals pair with visits of the same
patient, day and doctor. These are the keys by which visits were joined to their
billing, so Spark need not shuffle them again. Visits never carry a
sentinel patient id, so referral rows with one are dropped before the join:
the walk-in billing id is the hottest key and could never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refertrail.functions import codes, days

CHAT_ATTRIBUTION_COLUMNS = (
    "etns", "pvm", "laji", "lahete", "lahete_kaytetty", "lahete_tehty",
    "kaynti_summa", "lahetteen_summa", "summa", "ptr", "labr_id",
)
_MONEY = "decimal(38,4)"


def next_day_band_join(visits: DataFrame, referrals: DataFrame) -> DataFrame:
    """Left join each visit to referrals of its patient dated the visit day or the day after.

    Each referral is copied to the two visit days it can belong to (its own
    day and the day before), and the join is an equi-join on (patient, day).
    A patient with very many visits therefore spreads over many join keys
    instead of forming one huge range-join group, and every visit-referral
    pair still appears exactly once.
    """
    r = referrals.withColumn("_visit_day", F.explode(F.array(F.col("l_pvm"), F.col("l_pvm") - 1)))
    return visits.join(
        r, (visits["ht"] == r["l_ht"]) & (visits["pvm"] == r["_visit_day"]), "left"
    ).drop("_visit_day")


def chat_pairs(billed_visits: DataFrame, priced_referrals: DataFrame, positive_only: bool = True) -> DataFrame:
    """Visit-referral pairs with euro flags, keeping rows with any positive euros.

    ``positive_only=False`` keeps every pair, as the older payer variant did.

    A visit's euros repeat on each referral it pairs with. Besides the
    published columns the frame keeps the visit and referral invoice numbers
    (``v_nro``, ``l_nro``) and the referral's patient and day (``l_ht``, ``l_pvm``),
    for measures that count each euro once or go back to billing lines.
    """
    v = billed_visits.select(
        "ptr", "ht", "pvm", "etns", "laji", F.col("summa").alias("v_summa"), F.col("nro").alias("v_nro")
    )
    # Visits have no sentinel patients, whose referrals are the hottest keys.
    r = priced_referrals.where(codes.real_patient("ht")).select(
        F.col("ht").alias("l_ht"), F.col("pvm").alias("l_pvm"), F.col("summa").alias("l_summa"),
        F.col("nro").alias("l_nro"), "lahete", "labr_id",
    )
    p = next_day_band_join(v, r)
    kaynti = F.coalesce(F.col("v_summa"), F.lit(0))
    lahete = F.coalesce(F.col("l_summa"), F.lit(0))
    out = p.select(
        "etns", "pvm", "laji", "lahete",
        F.when(F.col("lahete") == "V", 1).otherwise(0).alias("lahete_kaytetty"),
        F.when(F.col("l_summa").isNotNull(), 1).otherwise(0).alias("lahete_tehty"),
        kaynti.alias("kaynti_summa"),
        lahete.alias("lahetteen_summa"),
        (kaynti + lahete).alias("summa"),
        "ptr", "labr_id", "v_nro", "l_nro", "l_ht", "l_pvm",
    )
    if positive_only:
        out = out.where((F.col("kaynti_summa") > 0) | (F.col("lahetteen_summa") > 0))
    return out


def with_payer_of_visit(pairs: DataFrame, payers: DataFrame) -> DataFrame:
    """Pairs with the payer code of the visit's invoice (rows multiply per payment row)."""
    p = payers.select(F.col("nro").alias("_p_nro"), F.col("tns").alias("maksaja"))
    # Rows without an invoice match nothing. A second key spreads them over the partitions, as they would all meet in one otherwise.
    spread = F.coalesce(pairs["v_nro"], F.xxhash64(pairs["ptr"], pairs["pvm"]))
    return pairs.join(p, (pairs["v_nro"] == p["_p_nro"]) & (spread == p["_p_nro"]), "left").drop("_p_nro")


def chat_attribution(pairs: DataFrame) -> DataFrame:
    return pairs.select(*CHAT_ATTRIBUTION_COLUMNS)


def used_only(pairs: DataFrame) -> DataFrame:
    """Pairs whose referral was used (lahete exactly 'V')."""
    return pairs.where(F.col("lahete") == "V")


def unused_only(pairs: DataFrame) -> DataFrame:
    """Pairs with a referral that was not used; pairs without a referral are in neither set."""
    return pairs.where(F.col("lahete") != "V")


def _visit_side(visits: DataFrame, *payer: str) -> DataFrame:
    return visits.select(
        "etns", "ht", "pvm", "nro", "laji", "ptr", "dg_ryhma", "lkri", F.col("summa").alias("k_summa"), *payer
    )


def _distinct(rows: DataFrame) -> DataFrame:
    """Distinct rows, kept together by visit, so that counts of visits need no further shuffle."""
    return rows.repartition("ptr").distinct().withColumn("kaynti_summa", F.col("kaynti_summa").cast(_MONEY))


def _referral_side(referrals: DataFrame, key: str, *columns: F.Column | str) -> DataFrame:
    """Referrals with the patient, day and doctor of the visit that ``key`` names, without sentinel patients."""
    return referrals.where(F.col(key).isNotNull() & codes.real_patient("ht")).select(
        F.col("ht").alias("r_ht"), days.day_of_key(key).alias("r_pvm"), F.col("lkri").alias("r_lkri"), F.col("summa").alias("r_summa"),
        "lahete", *columns)


def _same_day(k: DataFrame, r: DataFrame) -> F.Column:
    return (k["ht"] == r["r_ht"]) & (k["pvm"] == r["r_pvm"])


def lab_attribution_used(visits: DataFrame, referrals: DataFrame) -> DataFrame:
    """Visits, a row for each payment, with used lab referrals billed on the visit day by the visit doctor."""
    k = _visit_side(visits, "maksaja", "maksu")
    r = _referral_side(referrals, "lab_kaynti", "lab_kaynti", "tutkimus")
    j = k.join(r, _same_day(k, r) & (k["lkri"] == r["r_lkri"]), "left")
    d = _distinct(j.select(
        "etns", "pvm", "nro", "lab_kaynti", "laji", "lahete",
        F.when(F.col("r_summa").isNotNull(), 1).otherwise(0).alias("lahete_tehty"),
        F.coalesce(F.col("k_summa"), F.lit(0)).alias("kaynti_summa"),
        F.coalesce(F.col("r_summa"), F.lit(0)).cast(_MONEY).alias("lahetteen_summa"),
        "ptr", "dg_ryhma", "tutkimus", "maksaja", "maksu",
    ))
    return d.select(
        "etns", "pvm", "laji",
        F.when(F.col("lahete") == "V", 1).otherwise(0).alias("lahete_kaytetty"),
        "lahete_tehty", "kaynti_summa", "lahetteen_summa",
        (F.col("kaynti_summa") + F.col("lahetteen_summa")).cast(_MONEY).alias("summa"),
        "maksaja", "ptr", "dg_ryhma", "lab_kaynti", "tutkimus",
    )


def lab_attribution_unused(visits: DataFrame, unused_keyed: DataFrame) -> DataFrame:
    """Visits with not-used lab referrals of the same patient made on the visit day, any doctor."""
    k = _visit_side(visits)
    r = _referral_side(unused_keyed, "kaynti", "lab_kaynti", "tutkimus")
    j = k.join(r, _same_day(k, r), "left")
    d = _distinct(j.select(
        "etns", "pvm", "nro", "lab_kaynti", "laji", "lahete",
        F.when(F.col("lahete").isNotNull(), 1).otherwise(0).alias("lahete_tehty"),
        F.coalesce(F.col("k_summa"), F.lit(0)).alias("kaynti_summa"),
        F.coalesce(F.col("r_summa"), F.lit(0)).cast(_MONEY).alias("lahetteen_summa"),
        "ptr", "dg_ryhma", "tutkimus",
    ))
    return d.select(
        "etns", "pvm", "laji",
        F.when(F.col("lahete") == "V", 1).otherwise(0).alias("lahete_kaytetty"),
        "lahete", "lahete_tehty", "kaynti_summa", "lahetteen_summa",
        (F.col("kaynti_summa") + F.col("lahetteen_summa")).cast(_MONEY).alias("summa"),
        F.lit(None).cast("string").alias("maksaja"),
        "ptr", "dg_ryhma", "lab_kaynti", "tutkimus",
    )


def imaging_attribution(visits: DataFrame, referrals: DataFrame) -> DataFrame:
    """Visits, a row for each payment, with imaging referrals of the same patient, day and doctor.

    The modality group is not kept before de-duplication, so two modalities
    with equal euros on one visit merge into one row.
    """
    k = _visit_side(visits, "maksaja", "maksu")
    r = _referral_side(referrals, "kuv_kaynti", "kuv_kaynti")
    j = k.join(r, _same_day(k, r) & (k["lkri"] == r["r_lkri"]), "left")
    d = _distinct(j.select(
        "etns", "pvm", "nro", "laji", "lahete",
        F.when(F.col("kuv_kaynti").isNotNull(), 1).otherwise(0).alias("lahete_tehty"),
        F.coalesce(F.col("k_summa"), F.lit(0)).alias("kaynti_summa"),
        F.coalesce(F.col("r_summa"), F.lit(0)).cast(_MONEY).alias("lahetteen_summa"),
        "ptr", "kuv_kaynti", "dg_ryhma", "maksaja", "maksu",
    ))
    return d.select(
        "etns", "pvm", "laji",
        F.when(F.col("lahete") == "V", 1).otherwise(0).alias("lahete_kaytetty"),
        "lahete_tehty", "kaynti_summa", "lahetteen_summa",
        (F.col("kaynti_summa") + F.col("lahetteen_summa")).cast(_MONEY).alias("summa"),
        "maksaja", "ptr", "kuv_kaynti", "dg_ryhma",
    )
