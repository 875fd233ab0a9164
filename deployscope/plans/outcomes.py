"""What drives outcomes: the effect of AI adoption against a control group, and the risk of coming deploys."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deployscope import config as C
from deployscope.functions import expressions as X
from deployscope.plans.star import production_deploys
from deployscope.session import run_folder
from deployscope.sources.tables import read_tables


def _key(day: dt.date) -> int:
    return int(day.strftime("%Y%m%d"))


# --- adoption against control -----------------------------------------------------------------


def compute_adoption_effect_vs_control(facts: DataFrame, repos: DataFrame, cutoff: dt.date = C.AI_CUTOFF) -> DataFrame:
    """Change of adopting repositories since the cutoff less that of repositories without AI.

    Every repository weighs the same, whatever its number of deploys.
    """
    fail = X.is_failure()
    metrics = {
        "lead_time_h": X.hours("lead_time_minutes"), "review_time_h": X.hours("pr_review_time_minutes"),
        "cfr_pct": 100.0 * fail.cast("double"), "mttr_h": F.when(fail, X.hours("recovery_time_minutes")),
    }
    after = F.col("time_id") >= _key(cutoff)
    per_repo = (production_deploys(facts).groupBy("scenario", "repository_id")
                .agg(*[F.struct(F.lit(name).alias("metric"), (F.avg(F.when(after, v)) - F.avg(F.when(~after, v))).alias("change")).alias(name)
                       for name, v in metrics.items()])
                .join(repos.select("repository_id", (F.col("ai_adoption_level") != "none").alias("adopts")), "repository_id"))
    changes = per_repo.select("scenario", "adopts", F.inline(F.array(*metrics)))
    adopter, control = F.when(F.col("adopts"), F.col("change")), F.when(~F.col("adopts"), F.col("change"))
    g = changes.groupBy("scenario", "metric").agg(
        F.count(adopter).alias("n_adopters"), F.count(control).alias("n_controls"),
        F.avg(adopter).alias("adopter_change"), F.avg(control).alias("control_change"),
        F.var_samp(adopter).alias("va"), F.var_samp(control).alias("vc"))
    return g.select(
        "scenario", "metric", "n_adopters", "n_controls", "adopter_change", "control_change",
        (F.col("adopter_change") - F.col("control_change")).alias("effect"),
        F.sqrt(X.ratio("va", "n_adopters") + X.ratio("vc", "n_controls")).alias("standard_error"))


def adoption_effect_vs_control(spark: SparkSession, base_dir: str) -> DataFrame:
    """The effect of AI adoption on speed, review, failures and recovery, with its standard error."""
    return compute_adoption_effect_vs_control(*read_tables(spark, base_dir, "deploy_facts", "repositories"))


# --- deploy risk ------------------------------------------------------------------------------

LEARN_UNTIL = dt.date(2025, 9, 1)
_CATEGORIES = ("scenario", "deploy_trigger", "hour", "weekday", "criticality_level", "service_type", "ai_adoption_level", "seniority_level")


def _numbers() -> dict[str, Column]:
    return {
        "size": F.log1p(F.col("lines_added") + F.col("lines_removed")), "review": F.log1p("pr_review_time_minutes"),
        "comments": F.log1p("num_comments_review"), "approvals": F.col("num_approvals"), "revisions": F.col("num_revisions_requested"),
        "ai": F.col("ai_generated_pct"), "ai_squared": F.pow("ai_generated_pct", F.lit(2)), "experience": F.col("experience_years"),
    }


def risk_features(deploys: DataFrame, repos: DataFrame, engineers: DataFrame) -> DataFrame:
    """What is known of each deploy before its release, as text categories and numbers without nulls.

    Deploys of unlisted repositories or engineers stay; what is missing is a category or a flag of its own.
    """
    known = (deploys.join(repos.select("repository_id", "criticality_level", "service_type", "ai_adoption_level"), "repository_id", "left")
             .join(engineers.select("engineer_id", "seniority_level", "experience_years"), "engineer_id", "left")
             .withColumns({"hour": F.hour("timestamp_deploy"), "weekday": F.weekday("timestamp_deploy")}))
    return known.select(
        "deploy_id", F.col("scenario").alias("of"), X.is_failure().cast("double").alias("label"), "time_id",
        *[F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c) for c in _CATEGORIES],
        *[F.coalesce(v.cast("double"), F.lit(0.0)).alias(name) for name, v in _numbers().items()],
        F.col("ai_generated_pct").isNull().cast("double").alias("ai_unknown"))


def learn_risk(features: DataFrame) -> PipelineModel:
    """A logistic model of failure; its probabilities are calibrated on the deploys it learns from."""
    indexed, encoded = [f"{c}_index" for c in _CATEGORIES], [f"{c}_vector" for c in _CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(_CATEGORIES), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded),
        VectorAssembler(inputCols=[*encoded, *_numbers(), "ai_unknown"], outputCol="features"),
        LogisticRegression(regParam=0.002, maxIter=50),
    ]).fit(features)


def deploy_risk_scoring(spark: SparkSession, base_dir: str, until: dt.date = LEARN_UNTIL) -> DataFrame:
    """Probability of failure of each production deploy from ``until`` on, learned from all earlier ones.

    The model is stored, and the scores come from the stored copy.
    """
    facts, repos, engineers = read_tables(spark, base_dir, "deploy_facts", "repositories", "engineers")
    features = risk_features(production_deploys(facts), repos, engineers)
    path = f"{run_folder(spark, 'deploy_risk_scoring')}/model"
    learn_risk(features.filter(F.col("time_id") < _key(until))).write().save(path)
    scored = PipelineModel.load(path).transform(features.filter(F.col("time_id") >= _key(until)))
    return scored.select("deploy_id", F.col("of").alias("scenario"), vector_to_array("probability")[1].alias("failure_risk"))
