"""Referral attribution on Spark.

Attributes laboratory and imaging referrals to the clinic visits that produced
them, puts euros on both, and rolls the result up by week, month and year.
Every stage is a pure DataFrame function; the jobs in ``refertrail.plans``
wire them to Parquet sources and sinks.
"""

__all__ = ["params"]
