"""The minimum end-to-end slice as one lazy plan with no writes.

Raw session export -> staging -> session facts -> engagement mart -> the ten
longest user-days.  Useful as a smoke check of the whole chain: Catalyst
plans it as one job with a shuffle per grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans import facts, marts, reports, staging
from shoplake.session import configure
from shoplake.sources.documents import read_source
from shoplake.tables import SESSIONS


def top_users_from_exports(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    configure(spark)
    raw = read_source(spark, source_dir, SESSIONS.source)
    fact = facts.session_facts(staging.stage(raw, SESSIONS))
    return reports.top_users_by_time(marts.engagement(fact), k)
