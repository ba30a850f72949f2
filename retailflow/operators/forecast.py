"""Next-week low-stock prediction from the weekly fact.

Each (warehouse, item) pair gets a row for every calendar week from its first
sale on. In a week without sales the row carries the pair's latest sales and
stock forward, so a pair that paused is judged like any other. The label says
whether the pair is flagged low on stock in the next calendar week. A logistic
regression, trained with Spark ML over all labelled rows, scores the latest week.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["warehouse_sk", "item_sk"]
FEATURES = ["flag_now", "flag_1", "flag_2", "supply", "log_qty", "log_inv", "qty_trend", "gap_weeks",
            "recent_rows", "recent_flags", "past_flag_rate", "past_rows", "weeks_since"]
WEEK_DAYS = 7
# Rows that one task trains on.
ROWS_IN_PART = 250_000
# Candidate decision thresholds; the one with the best F1 on the training
# weeks is used.
THRESHOLDS = [0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.6, 0.7]


def weekly_features(weekly: DataFrame, latest_week: int) -> DataFrame:
    """Features and next-week label of every pair and week up to ``latest_week``.

    All windows run per (warehouse, item) pair ordered by week, so a pair's
    history stays in one partition and holds at most one row per calendar week.
    """
    order = Window.partitionBy(*PAIR).orderBy("sold_wk_sk")
    quantity = F.log1p(F.greatest("sum_qty_wk", F.lit(0)).cast("double"))
    next_sale = F.lead("sold_wk_sk").over(order)
    sales = weekly.select(
        *PAIR, F.col("sold_wk_sk").alias("sale_week"),
        F.col("low_stock_flg_wk").cast("double").alias("flag"),
        F.least(F.col("wks_sply").cast("double"), F.lit(10.0)).alias("supply"),
        quantity.alias("log_qty"),
        F.log1p(F.greatest("inv_qty_wk", F.lit(0)).cast("double")).alias("log_inv"),
        F.coalesce(quantity - F.lag(quantity).over(order), F.lit(0.0)).alias("qty_trend"),
        F.coalesce(F.least((F.col("sold_wk_sk") - F.lag("sold_wk_sk").over(order)) / WEEK_DAYS, F.lit(10.0)),
                   F.lit(10.0)).alias("gap_weeks"),
        F.greatest("sold_wk_sk", F.coalesce(next_sale - WEEK_DAYS, F.lit(latest_week))).alias("until"))
    weeks = sales.withColumn("sold_wk_sk", F.explode(F.sequence("sale_week", "until", F.lit(WEEK_DAYS).cast("bigint"))))
    sold = F.col("sold_wk_sk") == F.col("sale_week")
    weeks = weeks.select("*", sold.cast("double").alias("sold"), F.when(sold, F.col("flag")).otherwise(0.0).alias("flag_now"))

    recent, before = order.rowsBetween(-8, -1), order.rowsBetween(Window.unboundedPreceding, -1)
    total = lambda column, frame: F.coalesce(F.sum(column).over(frame), F.lit(0.0))
    return weeks.select(
        *PAIR, "sold_wk_sk", "flag_now",
        F.lag("flag_now", 1, 0.0).over(order).alias("flag_1"),
        F.lag("flag_now", 2, 0.0).over(order).alias("flag_2"),
        "supply", "log_qty", "log_inv", "qty_trend", "gap_weeks",
        F.log1p((F.col("sold_wk_sk") - F.col("sale_week")) / WEEK_DAYS).alias("weeks_since"),
        (total("sold", recent) / 8.0).alias("recent_rows"),
        (total("flag_now", recent) / 8.0).alias("recent_flags"),
        (total("flag_now", before) / F.greatest(total("sold", before), F.lit(1.0))).alias("past_flag_rate"),
        F.log1p(total("sold", before)).alias("past_rows"),
        F.lead("flag_now", 1, 0.0).over(order).alias("label"))


def dealt_for_training(features: DataFrame) -> DataFrame:
    """The rows in parts of bounded size, as training keeps those of a task in memory."""
    parts = features.count() // ROWS_IN_PART + 1
    return features.repartition(parts, *PAIR, "sold_wk_sk") if parts > 1 else features


def fit_low_stock_model(features: DataFrame) -> PipelineModel:
    """Logistic regression of the next-week flag on the features."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="x")
    model = LogisticRegression(featuresCol="x", labelCol="label", maxIter=100, regParam=0.001)
    dealt = dealt_for_training(features).persist()  # read several times, so shuffled only once
    try:
        return Pipeline(stages=[assembler, model]).fit(dealt)
    finally:
        dealt.unpersist()


def probabilities(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Each row with the probability that its pair is flagged the next week."""
    return model.transform(features).withColumn("probability_flag", vector_to_array("probability")[1])


def best_threshold(scored: DataFrame) -> float:
    """The candidate threshold with the best F1 on labelled rows (one
    aggregate pass; a handful of counts come back)."""
    counts = scored.agg(*[
        F.struct(F.sum(((F.col("probability_flag") >= t) & (F.col("label") == 1)).cast("long")).alias("tp"),
                 F.sum(((F.col("probability_flag") >= t) & (F.col("label") == 0)).cast("long")).alias("fp"),
                 F.sum(((F.col("probability_flag") < t) & (F.col("label") == 1)).cast("long")).alias("fn"))
         .alias(f"t{i}") for i, t in enumerate(THRESHOLDS)]).first()
    best, best_f1 = 0.5, -1.0
    for i, t in enumerate(THRESHOLDS):
        c = counts[f"t{i}"]
        tp, fp, fn = c["tp"] or 0, c["fp"] or 0, c["fn"] or 0
        f1 = 2 * tp / (2 * tp + fp + fn) if tp else 0.0
        if f1 > best_f1:
            best, best_f1 = t, f1
    return best


def score(model: PipelineModel, features: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Probability and prediction that each row's pair is flagged the next week."""
    p = F.col("probability_flag")
    return probabilities(model, features).select(
        *PAIR, "sold_wk_sk", (F.col("sold_wk_sk") + WEEK_DAYS).alias("predicted_wk_sk"),
        p.alias("probability"), (p >= threshold).alias("predicted_low_stock"))


def predict_next_week(features: DataFrame, latest_week: int) -> DataFrame:
    """Train on every week before the latest one (threshold included);
    score the latest week."""
    train = features.where(F.col("sold_wk_sk") < latest_week)
    model = fit_low_stock_model(train)
    threshold = best_threshold(probabilities(model, train))
    return score(model, features.where(F.col("sold_wk_sk") == latest_week), threshold)


def score_schema(spark) -> DataFrame:
    """An empty prediction (no weekly rows to learn from)."""
    return spark.createDataFrame([], "warehouse_sk bigint, item_sk bigint, sold_wk_sk bigint, "
                                     "predicted_wk_sk bigint, probability double, predicted_low_stock boolean")
