"""Forecasts beyond the monthly model run: the best rule per category, and several months ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import zero_if_missing
from shelfcast.operators.scoring import STAND_IN_INTERCEPT, STAND_IN_WEIGHTS, stand_in_model

#: Mean errors closer than this are equal.
TIE = 1e-9
#: Forecasts below this are rounding of zero.
NOTHING = 1e-9


def method_forecasts() -> dict:
    """The forecast of every method, in the order that decides between equal ones."""
    lag = lambda k: zero_if_missing(f"units_lag_{k}")
    methods = {"model": stand_in_model().column(), "last_month": lag(1), "last_year": lag(12),
               "mean_3": (lag(1) + lag(2) + lag(3)) / 3}
    return {name: F.greatest(forecast, F.lit(0.0)) for name, forecast in methods.items()}


def method_errors(labelled: DataFrame) -> DataFrame:
    """``category_name, n, <method>...``: each method's mean error over rows whose units (``label``) are known."""
    errors = [F.avg(F.abs(forecast - F.col("label"))).alias(name) for name, forecast in method_forecasts().items()]
    return labelled.where("label is not null").groupBy("category_name").agg(F.count(F.lit(1)).alias("n"), *errors)


def champions(errors: DataFrame) -> DataFrame:
    """``category_name, method``: the method that has erred least."""
    names = list(method_forecasts())
    least = F.least(*names)
    return errors.select("category_name", F.coalesce(*[F.when(F.col(x) - least < TIE, F.lit(x)) for x in names]).alias("method"))


def forecast_with_champions(features: DataFrame, winners: DataFrame) -> DataFrame:
    """Forecast each row (with ``category_name``) by its category's method, or by the model where none has won."""
    method = F.coalesce("method", F.lit("model"))
    predicted = F.coalesce(*[F.when(method == name, forecast) for name, forecast in method_forecasts().items()])
    won = winners.withColumnRenamed("category_name", "_category")
    return (features.join(won, F.col("category_name").eqNullSafe(F.col("_category")), "left")
            .select("item_id", "shop_id", "category_name", method.alias("method"), predicted.alias("predicted")))


def first_step(features: DataFrame) -> DataFrame:
    """``item_id, shop_id, u1, u2, u3, m``: what the first month's forecast looks back on."""
    columns = {"u1": "units_lag_1", "u2": "units_lag_2", "u3": "units_lag_3", "m": "item_mean_lag_1"}
    return features.select("item_id", "shop_id", *[zero_if_missing(c).alias(name) for name, c in columns.items()])


def forecast_step(rows: DataFrame) -> DataFrame:
    """``rows`` with their forecast, ``predicted``."""
    total = sum((F.lit(w) * F.col(c) for w, c in zip(STAND_IN_WEIGHTS.values(), ("u1", "u2", "u3", "m"))), F.lit(0.0))
    total = total + F.lit(STAND_IN_INTERCEPT)
    return rows.withColumn("predicted", F.when(total < NOTHING, 0.0).otherwise(total))


def next_step(done: DataFrame) -> DataFrame:
    """What the month after ``done`` looks back on: its forecasts take the place of sales."""
    means = done.groupBy(F.col("item_id").alias("_item")).agg(F.avg("predicted").alias("_mean"))
    return (done.join(means, F.col("item_id").eqNullSafe(F.col("_item")))
            .select("item_id", "shop_id", F.col("predicted").alias("u1"), F.col("u1").alias("u2"), F.col("u2").alias("u3"),
                    F.col("_mean").alias("m")))
