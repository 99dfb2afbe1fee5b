"""Features of the monthly scoring run: building them from sales, and watching how they move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import nan_to_null

LAGS = (1, 2, 3, 6, 12)
#: A pair has features for this many months after one with a target row.
ACTIVE_MONTHS = 12
LONGEST_ON_SALE = 99
#: Distinct values of a feature are compared in about so many ranges side by side.
RANGES = 64


def month_number(day) -> Column:
    """Calendar months since the year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def monthly_units(targets: DataFrame) -> DataFrame:
    """``item_id, shop_id, at, units``: the units of each pair and calendar month, null where unknown.

    The row loaded last counts, of several the one with most units.
    """
    last = F.max(F.struct("loaded_at", nan_to_null("units").alias("units")))
    return (targets.groupBy("item_id", "shop_id", month_number("month").alias("at")).agg(last.alias("last"))
            .select("item_id", "shop_id", "at", F.col("last.units").alias("units")))


def sales_features(targets: DataFrame) -> DataFrame:
    """Lagged units, means and age of every pair, for each month up to the one after the newest.

    A month's features come from earlier months only. Each pair's months are
    gathered in one map, as long as its history, so no row is copied for each
    month that looks back on it.
    """
    units = monthly_units(targets)
    newest = targets.agg(F.max(month_number("month")).alias("newest")).scalar()
    active = F.array_distinct(F.flatten(F.transform(F.map_keys("past"), lambda m: F.sequence(m + 1, m + ACTIVE_MONTHS))))
    lags = [F.try_element_at("past", F.col("at") - k).alias(f"units_lag_{k}") for k in LAGS]
    pairs = (units.groupBy("item_id", "shop_id")
             .agg(F.map_from_entries(F.collect_list(F.struct("at", "units"))).alias("past"), F.min("at").alias("first"))
             .withColumn("at", F.explode(active)).where(F.col("at") <= newest + 1)
             .select("item_id", "shop_id", "at", *lags,
                     F.least(F.col("at") - F.col("first"), F.lit(LONGEST_ON_SALE)).cast("int").alias("months_on_sale")))
    for owner in ("shop", "item"):
        means = units.groupBy(f"{owner}_id", (F.col("at") + 1).alias("at")).agg(F.avg("units").alias(f"{owner}_mean_lag_1"))
        pairs = pairs.join(means, [f"{owner}_id", "at"], "left")
    return pairs.select("item_id", "shop_id", month_start(F.col("at")).alias("month"), *[f"units_lag_{k}" for k in LAGS],
                        "shop_mean_lag_1", "item_mean_lag_1", "months_on_sale")


def feature_drift(features: DataFrame, names: list[str]) -> DataFrame:
    """How far each feature's distribution has moved since the month before.

    ``distance`` is the largest gap between both months' shares of values up to
    some number (the two-sample Kolmogorov-Smirnov statistic), from 0 to 1.
    Equal values are counted first. The distinct ones are then dealt into
    ranges, whose totals tell each range where its running counts begin, so
    that no feature is a single task; the distance is exact.
    """
    long = features.select("month", *[nan_to_null(F.col(c).cast("double")).alias(c) for c in names]) \
        .unpivot("month", names, "feature", "value")
    counts = long.groupBy("feature", "month", "value").agg(F.count(F.lit(1)).alias("n"))
    by_month = Window.partitionBy("feature").orderBy("month")
    months = (counts.groupBy("feature", "month")
              .agg(F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_missing"))
              .withColumn("n_values", F.col("n_rows") - F.col("n_missing"))
              .withColumn("n_before", F.lag("n_values").over(by_month))
              .withColumn("following", F.lead("month").over(by_month)))

    known = counts.where("value is not null")
    cuts = known.groupBy("feature").agg(F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)]).alias("cuts"))
    # each month's values count for itself and, as those before, for the month that follows
    sides = F.array(F.struct(F.col("month").alias("at"), F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
                    F.struct(F.col("following").alias("at"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before")))
    values = (known.join(months.select("feature", "month", "following"), ["feature", "month"]).join(cuts, "feature")
              .withColumn("range", F.size(F.filter("cuts", lambda c: c < F.col("value"))))
              .select("feature", "value", "range", F.inline(sides)).where("at is not null")
              .groupBy("feature", "at", "range", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before")))
    earlier = Window.partitionBy("feature", "at").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (values.groupBy("feature", "at", "range").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
              .select("feature", "at", "range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_start") for c in ("now", "before")]))
    up_to = Window.partitionBy("feature", "at", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = values.select("feature", "at", "range", *[F.sum(c).over(up_to).alias(c) for c in ("now", "before")])
    sizes = months.where("n_values > 0 and n_before > 0").select("feature", F.col("month").alias("at"), "n_values", "n_before")
    gap = F.abs((F.col("now") + F.col("now_start")) / F.col("n_values") - (F.col("before") + F.col("before_start")) / F.col("n_before"))
    distance = (running.join(starts, ["feature", "at", "range"]).join(sizes, ["feature", "at"])
                .groupBy("feature", F.col("at").alias("month")).agg(F.max(gap).alias("distance")))
    return months.join(distance, ["feature", "month"], "left").select("feature", "month", "n_rows", "n_missing", "distance")
