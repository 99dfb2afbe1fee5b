"""Forecast errors of a pair over time: what to expect next, and whether they change.

All figures come from per-month sums, so a pair with very many forecasts is
reduced to one row per month before anything is gathered. Errors are computed
from the stored forecast and actual, not taken from the stored error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import abs_error, is_evaluated, nan_to_null
from shelfcast.operators.evaluation import filter_evaluated

PAIR = ["item_id", "shop_id"]
#: Slopes smaller than this are rounding of a constant error.
FLAT_SLOPE = 1e-9


def error_history(forecasts: DataFrame) -> DataFrame:
    """``item_id, shop_id, history``: number and sum of errors per month with actuals."""
    monthly = filter_evaluated(forecasts).groupBy(*PAIR, "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum(abs_error()).alias("total"))
    return monthly.groupBy(*PAIR).agg(F.sort_array(F.collect_list(F.struct("month", "n", "total"))).alias("history"))


def _count(months: Column) -> Column:
    return F.coalesce(F.aggregate(months, F.lit(0).cast("long"), lambda n, m: n + m.n), F.lit(0)).cast("long")


def _mean(months: Column) -> Column:
    """Mean error over the months given; null without any."""
    total = F.aggregate(months, F.lit(0.0), lambda total, m: total + m.total)
    return F.when(_count(months) > 0, total / _count(months))


def expected_errors(forecasts: DataFrame) -> DataFrame:
    """For each forecast without an actual, the mean error of its pair in earlier months.

    Forecasts of the same month never count, not even for a repeated key.
    """
    waiting = forecasts.where(~is_evaluated())
    past = F.filter("history", lambda m: m.month < F.col("month"))
    return (waiting.join(error_history(forecasts), PAIR, "left")
            .select("id", *PAIR, "month", "predicted", _count(past).alias("n_past"), _mean(past).alias("expected_error")))


def errors_before_after(problems: DataFrame, forecasts: DataFrame) -> DataFrame:
    """For each problem, the pair's errors up to the day of the report and after it.

    A problem without a report time has neither side.
    """
    day = F.to_date("reported_at")
    before = F.filter("history", lambda m: m.month <= day)
    after = F.filter("history", lambda m: m.month > day)
    return (problems.join(error_history(forecasts), PAIR, "left")
            .select("id", *PAIR, "status", _count(before).alias("n_before"), _mean(before).alias("mae_before"),
                    _count(after).alias("n_after"), _mean(after).alias("mae_after")))


def error_trends(forecasts: DataFrame) -> DataFrame:
    """Per pair, the slope of a line through its errors, in units per month; positive is getting worse.

    Every forecast is one point at its calendar month, so missing months leave
    a gap. One month alone has no slope.
    """
    month = F.year("month") * 12 + F.month("month")
    points = filter_evaluated(forecasts).where(~F.isnan("predicted") & F.col("predicted").isNotNull())
    slope = F.regr_slope("error", "at")
    return (points.select(*PAIR, abs_error().alias("error"), month.alias("at")).groupBy(*PAIR)
            .agg(F.count(F.lit(1)).alias("n_forecasts"), F.size(F.collect_set("at")).cast("long").alias("n_months"),
                 slope.alias("slope"))
            .withColumn("slope", F.when(F.col("n_months") > 1, F.when(F.abs("slope") < FLAT_SLOPE, 0.0).otherwise(F.col("slope")))))


def accuracy_as_known(forecasts: DataFrame, targets: DataFrame, months: int = 12) -> DataFrame:
    """Each month's accuracy as it stood at the start of each of the ``months`` calendar months after it.

    Only targets loaded before that moment count. Target rows are first reduced
    to what each calendar month of loading left behind, so the history joined
    to a forecast has at most one entry per month. ``n_changed`` counts the
    forecasts whose units had another value, or none, a month earlier.
    """
    key, next_month = [*PAIR, "month"], lambda day: F.add_months(F.trunc(day, "month"), 1)
    history = (targets.groupBy(*key, next_month("loaded_at").alias("since"))
               .agg(F.max(F.struct("loaded_at", nan_to_null("units").alias("units"))).alias("last"))
               .groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("since", F.col("last.units").alias("units")))).alias("history")))
    newest = targets.agg(next_month(F.max("loaded_at"))).scalar()

    def known(moment: Column) -> Column:
        return F.try_element_at(F.filter("history", lambda h: h.since <= moment), F.lit(-1)).units

    moments = F.transform(F.sequence(F.lit(1), F.lit(months)), lambda k: F.add_months(F.trunc("month", "month"), k))
    error = F.col("predicted") - F.col("units")
    return (forecasts.where(~F.isnan("predicted")).join(history, key)
            .withColumn("as_of", F.explode(moments)).where(F.col("as_of") <= newest)
            .select("month", "as_of", "predicted", known(F.col("as_of")).alias("units"),
                    known(F.add_months("as_of", -1)).alias("units_before"))
            .where("units is not null").groupBy("month", "as_of")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("units").eqNullSafe(F.col("units_before"))).alias("n_changed"),
                 F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse")))
