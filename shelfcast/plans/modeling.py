"""Model jobs: scoring with a shipped model file, and training a units model.

Scoring ships the model file to every executor (``SparkContext.addFile``);
each Python worker loads it once per task and scores Arrow batches through
``mapInPandas``, with the feature frame keeping its column names and order.

Training fits a Spark ML linear regression on the feature rows labelled with the
resolved actual units, holding out the last month, and reports the held-out
RMSE of the model and of the naive forecast (last month's units).
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections.abc import Callable

import numpy as np
from pyspark import SparkFiles
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import zero_if_missing
from shelfcast.operators import scoring as sc
from shelfcast.operators.targets import effective_units
from shelfcast.plans.common import as_date
from shelfcast.plans.storage import FileSystem
from shelfcast.session import new_work_dir
from shelfcast.sources.tables import Tables

MODEL_DIR = os.path.join(os.path.dirname(__file__), os.pardir, "models")
DEFAULT_MODEL_FILE = os.path.normpath(os.path.join(MODEL_DIR, "units_linear_v1.json"))
HOLDOUT_MONTH = dt.date(2025, 12, 1)
LAST_TRAINING_MONTH = dt.date(2025, 11, 1)
FIRST_BACKTEST_MONTH = dt.date(2025, 7, 1)


def ship_model_file(spark: SparkSession, path: str):
    """Ship a model file to every executor; return a loader to call on the workers."""
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)

    def load():
        with open(SparkFiles.get(name), encoding="utf-8") as fh:
            return sc.LinearUnitsModel.from_json(fh.read())
    return load


def score_with_model_file(spark: SparkSession, folder: str,
                          model_file: str = DEFAULT_MODEL_FILE) -> DataFrame:
    """Score every feature row with the serialized model shipped to the workers."""
    feats = Tables(spark, folder).feature_rows()
    loader = ship_model_file(spark, model_file)
    return sc.score_model(feats, loader, sc.feature_columns(feats)).select(
        "item_id", "shop_id", "month", "predicted")


def score_with_loader(features: DataFrame, model_file: str, load: Callable[[str], object],
                      out_dir: str | None = None) -> DataFrame:
    """Score feature rows with a model of any kind, kept in a file.

    ``load`` runs on the workers with the file's local path and returns the
    model: an object whose ``predict`` turns a pandas frame of the feature
    columns into one number per row. The file may lie anywhere Spark can read;
    a missing one stops the run. So does any row without a forecast (null or
    NaN): these rows are listed under ``<out_dir>/missing``.
    """
    spark = features.sparkSession
    out = out_dir or new_work_dir(spark, "custom_model")
    spark.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)
    scored = sc.score_model(features, lambda: load(SparkFiles.get(name)))
    scored.select(*sc.KEY_COLUMNS, "predicted").write.parquet(f"{out}/scored")
    rows = spark.read.parquet(f"{out}/scored")
    missing = rows.where(F.col("predicted").isNull())
    if not missing.isEmpty():
        missing.write.parquet(f"{out}/missing")
        raise ValueError(f"{missing.count()} rows have no forecast; they are listed in {out}/missing")
    return rows


SCORE_WITH_MODEL_FILE_SQL = """
SELECT item_id, shop_id, month,
       greatest(0.6 * coalesce(CASE WHEN isnan(units_lag_1) THEN NULL ELSE units_lag_1 END, 0)
              + 0.2 * coalesce(CASE WHEN isnan(units_lag_2) THEN NULL ELSE units_lag_2 END, 0)
              + 0.1 * coalesce(CASE WHEN isnan(units_lag_3) THEN NULL ELSE units_lag_3 END, 0)
              + 0.1 * coalesce(CASE WHEN isnan(item_mean_lag_1) THEN NULL
                                    ELSE item_mean_lag_1 END, 0)
              - 0.05, 0) AS predicted
FROM feature_rows
"""


def labelled_features(features: DataFrame, targets: DataFrame) -> DataFrame:
    """Feature rows with ``label`` = the key's effective target units (NULL when none)."""
    units = effective_units(targets).withColumnRenamed("units", "label")
    return features.join(units, ["item_id", "shop_id", "month"], "left")


def _vectorised(df: DataFrame, feature_cols: list[str]) -> DataFrame:
    filled = df.select("*", *[zero_if_missing(c).alias(f"_f_{c}") for c in feature_cols])
    assembler = VectorAssembler(inputCols=[f"_f_{c}" for c in feature_cols],
                                outputCol="features")
    return assembler.transform(filled)


def fit_units_model(train: DataFrame, feature_cols: list[str]):
    """Least-squares linear regression on the twelve features (missing values as 0).

    Spark ML solves the normal equations from a distributed aggregate of the
    feature Gram matrix, one pass over the training rows at any data size.
    Lagged units carry most of the signal and the month counter a trend,
    which a linear fit extrapolates one month ahead without trouble.
    """
    model = LinearRegression(featuresCol="features", labelCol="label", solver="normal")
    return model.fit(_vectorised(train, feature_cols))


def train_forecast_model(spark: SparkSession, folder: str, holdout=HOLDOUT_MONTH,
                         last_training_month=LAST_TRAINING_MONTH,
                         report_dir: str | None = None) -> DataFrame:
    """Fit on months up to the last training month; forecast the held-out month.

    Returns ``item_id, shop_id, predicted`` for every held-out feature row
    (finite, at least 0) and writes the held-out RMSE of the model and of the
    naive forecast (``units_lag_1``, NULL as 0) to ``report.json``.
    """
    t = Tables(spark, folder)
    holdout, last = as_date(holdout), as_date(last_training_month)
    feats = t.feature_rows()
    feature_cols = sc.feature_columns(feats)
    targets = t.target_rows().where(F.col("month") <= F.lit(last))
    train = labelled_features(feats.where(F.col("month") <= F.lit(last)), targets).where(
        F.col("label").isNotNull())
    model = fit_units_model(train, feature_cols)
    test = _vectorised(feats.where(F.col("month") == F.lit(holdout)), feature_cols)
    scored = model.transform(test).withColumn(
        "predicted", F.greatest(F.coalesce(F.nanvl("prediction", F.lit(0.0)), F.lit(0.0)),
                                F.lit(0.0)))
    out = scored.select("item_id", "shop_id", "month", "predicted", "units_lag_1")
    report_dir = report_dir or new_work_dir(spark, "train_forecast_model")
    out.write.mode("errorifexists").parquet(f"{report_dir}/predictions")
    saved = spark.read.parquet(f"{report_dir}/predictions")
    evaluation = labelled_features(saved, t.target_rows()).where(F.col("label").isNotNull())
    naive = zero_if_missing("units_lag_1")
    metrics = evaluation.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col("predicted") - F.col("label")) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg((naive - F.col("label")) ** 2)).alias("naive_rmse")).first()
    report = {"holdout_month": holdout.isoformat(), "n_labelled": metrics.n,
              "model_rmse": metrics.model_rmse, "naive_rmse": metrics.naive_rmse}
    FileSystem(spark).touch(f"{report_dir}/report.json", json.dumps(report))
    return saved.select("item_id", "shop_id", "predicted")


def month_moments(rows: DataFrame, columns: list[str]) -> dict[dt.date, np.ndarray]:
    """Per month, the sums of products of all pairs of columns: all that least squares needs.

    The matrices of several months add up, so one pass over the rows serves
    every training period. What comes back is one small matrix per month.
    """
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    sums = [F.sum(F.col(columns[i]) * F.col(columns[j])).alias(f"s{n}") for n, (i, j) in enumerate(pairs)]
    moments = {}
    for row in rows.groupBy("month").agg(*sums).collect():
        matrix = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(pairs, row[1:]):
            matrix[i, j] = matrix[j, i] = value
        moments[row.month] = matrix
    return moments


def least_squares(moments: np.ndarray) -> np.ndarray:
    """Weights of all columns but the last that come closest to the last.

    Columns are scaled first; ones that others make up get the smallest weights that fit.
    """
    scale = np.sqrt(np.diag(moments)[:-1])
    scale[scale == 0] = 1.0
    inputs, target = moments[:-1, :-1] / np.outer(scale, scale), moments[:-1, -1] / scale
    return np.linalg.lstsq(inputs, target, rcond=1e-10)[0] / scale


def backtest(features: DataFrame, targets: DataFrame, forecasts: DataFrame, first_month: dt.date) -> DataFrame:
    """Errors of a model refitted before each month from ``first_month`` on, next to the stored and naive forecasts.

    The model of a month sees the labelled rows of earlier months only. Rows
    count where both an actual and a stored forecast exist.
    """
    spark, names = features.sparkSession, sc.feature_columns(features)
    inputs = ["one", *[f"x{i}" for i in range(len(names))]]
    labelled = (labelled_features(features, targets).where(F.col("label").isNotNull())
                .select("item_id", "shop_id", "month", F.lit(1.0).alias("one"),
                        *[zero_if_missing(name).alias(x) for name, x in zip(names, inputs[1:])],
                        zero_if_missing("units_lag_1").alias("naive"), "label"))
    path = f"{new_work_dir(spark, 'backtest')}/labelled"
    labelled.write.parquet(path)
    rows = spark.read.parquet(path)

    moments = month_moments(rows, [*inputs, "label"])
    nothing = np.zeros((len(inputs) + 1, len(inputs) + 1))
    fitted = [(month, least_squares(sum((m for past, m in moments.items() if past < month), nothing)).tolist())
              for month in moments if month >= first_month]
    weights = spark.createDataFrame(fitted, "month date, weights array<double>")
    stored = (forecasts.where(F.col("month") >= F.lit(first_month)).groupBy("item_id", "shop_id", "month")
              .agg(F.max(F.struct("id", "predicted")).alias("last")))
    forecast = sum((F.col("weights")[i] * F.col(x) for i, x in enumerate(inputs)), F.lit(0.0))
    tested = (rows.join(F.broadcast(weights), "month").join(stored, ["item_id", "shop_id", "month"])
              .withColumn("model", F.greatest(forecast, F.lit(0.0))).withColumn("stored", F.col("last.predicted")))
    rmse = lambda c: F.sqrt(F.avg((F.col(c) - F.col("label")) ** 2)).alias(f"{c}_rmse")
    return tested.groupBy("month").agg(F.count(F.lit(1)).alias("n"), rmse("model"), rmse("stored"), rmse("naive"))


def retraining_backtest(spark: SparkSession, folder: str, first_month=FIRST_BACKTEST_MONTH) -> DataFrame:
    """Would a model refitted every month have beaten the published forecasts?"""
    t = Tables(spark, folder)
    return backtest(t.feature_rows(), t.target_rows(), t.forecasts(), as_date(first_month))
