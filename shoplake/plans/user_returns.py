"""Which users will come back within 30 days, learned from their own history.

Training needs no labels of its own: at any earlier time T, the sessions before
T are what was known, and those in the 30 days from T on tell who came back.
One row for each user and cut-off time is aggregated from the session facts, so
a user with very many sessions is combined before the shuffle.  Features look
at start times only, since the length of a session that still runs at T is not
known then.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.scratch import materialize
from shoplake.plans.models import roc_auc

WINDOW_DAYS = 30
CUTOFFS = 8  # earlier times that give training rows, 30 days apart
DEFAULT_TIME = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
FEATURES = ["idle", "idle_squared", "known_for", "sessions", "last_30", "last_90", "last_180", "active_days", "rate"]


@dataclass
class ReturnModel:
    scores: DataFrame
    holdout_auc: float
    model: PipelineModel | None


def histories(sessions: DataFrame, times: list[dt.datetime]) -> DataFrame:
    """For each user and each time ``at`` with earlier sessions: features, and ``label`` 1 if the user came back."""
    at = F.explode(F.array(*[F.lit(t).cast("timestamp") for t in times]))
    end = F.col("at") + F.expr(f"INTERVAL {WINDOW_DAYS} DAYS")
    seen = sessions.filter("user_id IS NOT NULL").select("user_id", "start_time", at.alias("at")).filter(F.col("start_time") < end)
    ago = (F.unix_micros("at") - F.unix_micros("start_time")) / 86.4e9  # days; not positive for sessions from then on
    recent = [F.log1p(F.count_if((F.col("ago") > 0) & (F.col("ago") <= d)).cast("double")).alias(f"last_{d}") for d in (30, 90, 180)]
    rows = seen.withColumn("ago", ago).groupBy("user_id", "at").agg(
        F.min(F.when(F.col("ago") > 0, F.col("ago"))).alias("since_last"),
        F.max("ago").alias("since_first"),
        F.count_if(F.col("ago") > 0).cast("double").alias("n"),
        F.log1p(F.approx_count_distinct(F.when(F.col("ago") > 0, F.floor("ago"))).cast("double")).alias("active_days"),
        F.max((F.col("ago") <= 0).cast("double")).alias("label"),
        *recent,
    )
    return rows.filter("n > 0").select(
        "user_id", "at", "label", "active_days", "last_30", "last_90", "last_180",
        F.log1p("since_last").alias("idle"),
        F.pow(F.log1p("since_last"), 2).alias("idle_squared"),
        F.log1p("since_first").alias("known_for"),
        F.log1p("n").alias("sessions"),
        F.log(F.col("n") / (F.col("since_first") + WINDOW_DAYS)).alias("rate"),
    )


def _fit(rows: DataFrame) -> PipelineModel:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.001, maxIter=50),
    ]).fit(rows)


def _scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    # Sums of parallel tasks differ in their last digits from run to run.
    score = F.round(vector_to_array("probability")[1], 6)
    return model.transform(rows).select("user_id", "label", score.alias("score"))


def return_probabilities(sessions: DataFrame, time: dt.datetime = DEFAULT_TIME) -> ReturnModel:
    """``user_id`` and ``return_probability`` of every user with a session before ``time``.

    Sessions from ``time`` on have no influence.  The latest cut-off is first held
    out, which gives ``holdout_auc``, and then trained on with the others.  If no
    user can have come back yet, there is no model and every probability is 0.5.
    """
    known = sessions.filter(F.col("start_time") < F.lit(time).cast("timestamp"))
    times = [time - dt.timedelta(days=WINDOW_DAYS * k) for k in range(CUTOFFS + 1)]
    rows = materialize(histories(known, times), "user-histories")
    now = rows.filter(F.col("at") == F.lit(time).cast("timestamp"))
    past = rows.filter(F.col("at") < F.lit(time).cast("timestamp"))
    if past.agg(F.count_distinct("label")).first()[0] < 2:
        return ReturnModel(now.select("user_id", F.lit(0.5).alias("return_probability")), float("nan"), None)
    latest = F.col("at") == F.lit(times[1]).cast("timestamp")
    earlier, auc = past.filter(~latest), float("nan")
    if earlier.agg(F.count_distinct("label")).first()[0] == 2:
        auc = roc_auc(_scored(_fit(earlier), past.filter(latest)))
    model = _fit(past)
    return ReturnModel(_scored(model, now).select("user_id", F.col("score").alias("return_probability")), auc, model)
