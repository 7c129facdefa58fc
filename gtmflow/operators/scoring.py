"""Propensity models trained with Spark MLlib: lead conversion and deal win probability.

Features are computed per record with built-in functions, assembled into vectors and fed to a
logistic regression; training and scoring are distributed MLlib jobs. Labels and leaked fields
(status, the converted id, stage, close date, loss reason) never enter the features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtmflow.functions.cleaning import coerce_timestamp
from gtmflow.operators.conformed import with_channel_group
from gtmflow.operators.funnel import with_funnel_flags

SPLIT_DATE = dt.date(2025, 1, 1)


def _model(numeric: list[str], categorical: list[str]) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_oh" for c in categorical], outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    stages = ([*indexers, encoder] if categorical else []) + [assembler, scaler, lr]
    return Pipeline(stages=stages)


def _positive_probability(scored: DataFrame) -> F.Column:
    return vector_to_array(scored["probability"])[1]


LEAD_NUMERIC = ["log_sales", "no_sales", "locations", "dm", "n_marketplaces", "n_ordering", "n_cuisines",
                "calls", "texts", "emails", "meeting", "activity", "activity_days"]


def lead_features(stg_leads_df: DataFrame) -> DataFrame:
    """One row per lead id: label, earliest submission date and numeric features.

    Lead rows are reduced per id with grouped aggregates (partial, map-side)."""
    rows = stg_leads_df.select(
        "lead_id",
        "form_submission_date",
        F.log1p(F.greatest(F.coalesce("predicted_sales_with_owner", F.lit(0.0)), F.lit(0.0))).alias("log_sales"),
        F.col("predicted_sales_with_owner").isNull().cast("double").alias("no_sales"),
        F.coalesce("location_count", F.lit(1)).cast("double").alias("locations"),
        (F.upper(F.trim("connected_with_decision_maker")) == "TRUE").cast("double").alias("dm"),
        F.size("marketplaces_used").cast("double").alias("n_marketplaces"),
        F.size("online_ordering_used").cast("double").alias("n_ordering"),
        F.size("cuisine_types").cast("double").alias("n_cuisines"),
        F.coalesce("sales_call_count", F.lit(0)).cast("double").alias("calls"),
        F.coalesce("sales_text_count", F.lit(0)).cast("double").alias("texts"),
        F.coalesce("sales_email_count", F.lit(0)).cast("double").alias("emails"),
        coerce_timestamp("first_meeting_booked_date", strict=False).isNotNull().cast("double").alias("meeting"),
        coerce_timestamp("last_sales_activity_date", strict=False).isNotNull().cast("double").alias("activity"),
        F.coalesce(
            F.datediff(F.to_date(coerce_timestamp("last_sales_activity_date", strict=False)), "form_submission_date"),
            F.lit(0),
        ).cast("double").alias("activity_days"),
        F.col("converted_opportunity_id").isNotNull().cast("double").alias("converted"),
    )
    return rows.groupBy("lead_id").agg(
        F.min("form_submission_date").alias("submitted"),
        F.max("converted").alias("label"),
        *[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in LEAD_NUMERIC],
    )


def lead_conversion_score(stg_leads_df: DataFrame, split: dt.date = SPLIT_DATE) -> DataFrame:
    """Train on leads first submitted before ``split``; score every lead submitted from then on.

    Training reads its rows several times, so the features are worked out once and kept."""
    units = lead_features(stg_leads_df).checkpoint()
    train = units.where(F.col("submitted") < F.lit(split))
    score = units.where(F.col("submitted") >= F.lit(split))
    model = _model(LEAD_NUMERIC, []).fit(train)
    scored = model.transform(score)
    return scored.select("lead_id", _positive_probability(scored).alias("score"))


OPP_NUMERIC = ["demo_set", "demo_time", "demo_ticked", "demo_lag", "cycle_start_lag", "created_month",
               "account_opps", "has_account", "no_source"]


def opportunity_features(fact_opportunity_df: DataFrame, stg_opportunities_df: DataFrame) -> DataFrame:
    """One row per opportunity id: label (1 won, 0 lost, NULL open), earliest creation date and
    features from source, channel, demo dates, the demo flag and the account's size."""
    flagged = with_channel_group(with_funnel_flags(fact_opportunity_df))
    per_account = fact_opportunity_df.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count_distinct("opportunity_id").alias("account_opps")
    )
    ticked = stg_opportunities_df.groupBy("opportunity_id").agg(
        F.max(F.coalesce(F.col("demo_held").cast("double"), F.lit(0.0))).alias("demo_ticked")
    )
    per_id = flagged.groupBy("opportunity_id").agg(
        F.max("closed_won_flag").alias("_won"),
        F.max("closed_lost_flag").alias("_lost"),
        F.min("created_date").alias("created"),
        F.first("account_id", ignorenulls=True).alias("account_id"),
        F.first("channel_group", ignorenulls=True).alias("channel_group"),
        F.max(F.col("demo_set_date").isNotNull().cast("double")).alias("demo_set"),
        F.max(F.col("demo_held_date").isNotNull().cast("double")).alias("demo_time"),
        F.avg(F.datediff("demo_held_date", "created_date")).alias("demo_lag"),
        F.avg(F.datediff("opp_start_date", "created_date")).alias("cycle_start_lag"),
        F.coalesce(F.max(F.col("source_channel").isNull().cast("double")), F.lit(0.0)).alias("no_source"),
    )
    label = F.when(F.col("_won") == 1, 1.0).when(F.col("_lost") == 1, 0.0)
    out = per_id.join(per_account, "account_id", "left").join(ticked, "opportunity_id", "left")
    return out.select(
        "opportunity_id",
        "created",
        label.alias("label"),
        F.coalesce("channel_group", F.lit("NONE")).alias("channel_group"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ["demo_set", "demo_time", "demo_ticked", "demo_lag", "cycle_start_lag"]],
        F.coalesce(F.month("created").cast("double"), F.lit(0.0)).alias("created_month"),
        F.log1p(F.coalesce("account_opps", F.lit(0)).cast("double")).alias("account_opps"),
        F.col("account_id").isNotNull().cast("double").alias("has_account"),
        "no_source",
    )


def score_deals(fact_opportunity_df: DataFrame, stg_opportunities_df: DataFrame, split: dt.date = SPLIT_DATE) -> DataFrame:
    """Train on won or lost deals created before ``split``; score open deals (``is_open``) and
    the closed deals created from then on. The features are worked out once and kept."""
    units = opportunity_features(fact_opportunity_df, stg_opportunities_df).checkpoint()
    train = units.where(F.col("label").isNotNull() & (F.col("created") < F.lit(split)))
    score = units.where(F.col("label").isNull() | (F.col("created") >= F.lit(split)))
    model = _model(OPP_NUMERIC, ["channel_group"]).fit(train)
    scored = model.transform(score.withColumn("is_open", F.col("label").isNull()).drop("label"))
    return scored.select("opportunity_id", "is_open", _positive_probability(scored).alias("win_probability"))


def win_probability(fact_opportunity_df: DataFrame, stg_opportunities_df: DataFrame, split: dt.date = SPLIT_DATE) -> DataFrame:
    """The chance of winning each deal that ``score_deals`` scores."""
    return score_deals(fact_opportunity_df, stg_opportunities_df, split).drop("is_open")


def auc(scored: DataFrame, score: str, label: str) -> float:
    """Area under the ROC curve of ``score`` against a 0/1 ``label`` (MLlib's evaluator)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = scored.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("y"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y", metricName="areaUnderROC")
    return evaluator.evaluate(data)
