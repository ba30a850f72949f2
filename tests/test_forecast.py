"""Low-stock prediction: held-out ranking and F1 against the persistence rule."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from retailflow.operators import forecast
from retailflow.operators.weekly import weekly_sales_inventory
from retailflow.plans import reports
from retailflow.plans.context import JobContext
from retailflow.plans.facts import line_sales


def _f1(df, predicted: str) -> float:
    r = df.agg(F.sum(((F.col(predicted) == 1) & (F.col("label") == 1)).cast("long")).alias("tp"),
               F.sum(((F.col(predicted) == 1) & (F.col("label") == 0)).cast("long")).alias("fp"),
               F.sum(((F.col(predicted) == 0) & (F.col("label") == 1)).cast("long")).alias("fn")).first()
    return 2 * r.tp / (2 * r.tp + r.fp + r.fn)


def test_held_out_weeks(spark, medium):
    ctx = JobContext.open(spark, medium, "test-forecast")
    weekly, _ = ctx.store.stage(weekly_sales_inventory(line_sales(ctx), ctx.raw.date_dim, ctx.raw.inventory), "weekly")
    weeks = sorted(r[0] for r in weekly.select("sold_wk_sk").distinct().collect())
    features, _ = ctx.store.stage(forecast.weekly_features(weekly, weeks[-1]), "features")
    cut, last = weeks[int(len(weeks) * 0.75)], weeks[-1]
    train = features.where(F.col("sold_wk_sk") < cut)
    model = forecast.fit_low_stock_model(train)
    threshold = forecast.best_threshold(forecast.probabilities(model, train))
    held = forecast.probabilities(model, features.where((F.col("sold_wk_sk") >= cut) & (F.col("sold_wk_sk") < last)))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability_flag", labelCol="label").evaluate(held)
    assert auc > 0.55
    # Every flagged pair counts, but for those that sell for the first time.
    first = weekly.groupBy(*forecast.PAIR).agg(F.min("sold_wk_sk").alias("first"))
    flagged = weekly.where(F.col("low_stock_flg_wk") & (F.col("sold_wk_sk") > cut)).withColumn(
        "w", F.coalesce("warehouse_sk", F.lit(-1)))
    known = flagged.join(first.withColumn("w", F.coalesce("warehouse_sk", F.lit(-1))).drop("warehouse_sk"), ["w", "item_sk"])
    assert held.where("label = 1").count() == known.where(F.col("sold_wk_sk") > F.col("first")).count()
    held = held.withColumn("predicted", (F.col("probability_flag") >= threshold).cast("double"))
    assert _f1(held, "predicted") > _f1(held, "flag_now")


def test_prediction_covers_latest_week(spark, small):
    rows = reports.predict_low_stock_next_week(spark, small).collect()
    assert rows
    assert len({r["sold_wk_sk"] for r in rows}) == 1
    ctx = JobContext.open(spark, small, "test-forecast")
    weekly = weekly_sales_inventory(line_sales(ctx), ctx.raw.date_dim, ctx.raw.inventory)
    assert len(rows) == weekly.select(*forecast.PAIR).distinct().count()
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["predicted_wk_sk"] == r["sold_wk_sk"] + 7 for r in rows)


def test_training_rows_are_dealt_out_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(forecast, "ROWS_IN_PART", 100)
    rows = spark.range(0, 1000, 1, 1).selectExpr("id % 7 AS warehouse_sk", "id AS item_sk", "id AS sold_wk_sk")
    assert max(row["count"] for row in forecast.dealt_for_training(rows).groupBy(F.spark_partition_id()).count().collect()) < 200
