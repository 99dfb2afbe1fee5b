"""Approximate figures stay within their bounds; models score and train as promised."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from shelfcast.plans import evaluation, modeling, reports
from shelfcast.sources.tables import Tables


def test_approx_forecast_kpis_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    got = reports.approx_forecast_kpis(spark, sf001).first()
    rows = t.forecasts().join(t.items(), "item_id").join(t.shops(), "shop_id")
    exact = rows.agg(F.count_distinct("item_name").alias("names"),
                     F.count_distinct("item_id", "shop_id").alias("pairs"),
                     F.count(F.lit(1)).alias("n")).first()
    assert abs(got.n_item_names - exact.names) <= 0.05 * exact.names
    assert abs(got.n_pairs - exact.pairs) <= 0.05 * exact.pairs
    assert got.n_rows == exact.n


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    t = Tables(spark, sf001)
    got = evaluation.approx_error_quantiles(spark, sf001).collect()
    errors = (t.forecasts().where(F.col("actual").isNotNull() & ~F.isnan("actual"))
              .join(t.items(), "item_id")
              .select("category_name", F.abs(F.col("predicted") - F.col("actual")).alias("e"))
              .toPandas())
    for row in got[:20]:
        group = errors[errors.category_name.isna()] if row.category_name is None else \
            errors[errors.category_name == row.category_name]
        values = sorted(group.e)
        n = len(values)
        assert n == row.n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            lo = sum(v < value for v in values)
            hi = sum(v <= value for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_scatter_sample_is_repeatable_and_distinct(spark, sf001):
    a = [r.id for r in evaluation.scatter_sample(spark, sf001).collect()]
    b = [r.id for r in evaluation.scatter_sample(spark, sf001).collect()]
    assert sorted(a) == sorted(b) and len(set(a)) == len(a) == 2000


def test_trained_model_beats_the_naive_forecast(spark, sf001, scratch):
    out = modeling.train_forecast_model(spark, sf001, report_dir=scratch)
    holdout = Tables(spark, sf001).feature_rows().where(F.col("month") == "2025-12-01")
    assert out.count() == holdout.count()
    assert out.where(F.isnan("predicted") | (F.col("predicted") < 0)
                     | F.col("predicted").isNull()).isEmpty()
    report = spark.read.json(f"{scratch}/report.json").first()
    assert report.model_rmse <= report.naive_rmse and math.isfinite(report.model_rmse)
