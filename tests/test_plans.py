"""Stages that large tables can't afford twice are not in the plans twice."""

from __future__ import annotations

from refertrail.plans import incremental
from refertrail.plans.pipelines import LoadPipeline
from refertrail.sources.tables import Sources


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_used_referrals_are_not_grouped_after_their_join(spark, small_dir):
    p = LoadPipeline(Sources(spark, small_dir))
    for referrals in (p.lab_referrals.where("lahete = 'V'"), p.imaging_referrals.where("lahete = 'V'")):
        before_join = optimized(referrals).split("Join LeftOuter")[0]
        assert "Aggregate" not in before_join


def test_rollups_of_stored_visits_do_not_join_payments_again(spark, small_dir, scratch_dir):
    p = LoadPipeline(Sources(spark, small_dir))
    p.visits_with_payers.limit(5).write.parquet(f"{scratch_dir}/visits")
    p.visits_with_diagnosis = p.visits_with_payers = spark.read.parquet(f"{scratch_dir}/visits")
    for name in incremental.DEPENDS_ON:
        assert not [f for f in incremental._rollup(name, p).inputFiles() if "maksut" in f]
