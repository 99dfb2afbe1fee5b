"""Column functions on hand-made values, including NULL, NaN and odd text."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from shelfcast.functions import columns as fn


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("y")).first().y


def test_derive_city_keeps_bang_and_first_word(spark):
    assert one(spark, fn.derive_city, "!Брисальта Восточный, 12 павильон", "string") == "!Брисальта"
    assert one(spark, fn.derive_city, "Santa Cruz Centro", "string") == "Santa"
    assert one(spark, fn.derive_city, "Online", "string") == "Online"
    assert one(spark, fn.derive_city, " leading", "string") == ""
    assert one(spark, fn.derive_city, None, "string") is None


def test_truncate_reason_counts_code_points(spark):
    text = "é" * 150 + "📉" * 150
    out = one(spark, fn.truncate_reason, text, "string")
    assert len(out) == 200 and out.endswith("📉")


def test_clip_keeps_missing_values_missing(spark):
    assert one(spark, fn.clip_nonnegative, -3.5, "double") == 0.0
    assert one(spark, fn.clip_nonnegative, 2.0, "double") == 2.0
    assert one(spark, fn.clip_nonnegative, None, "double") is None
    assert math.isnan(one(spark, fn.clip_nonnegative, float("nan"), "double"))


def test_nan_to_null_and_zero_if_missing(spark):
    assert one(spark, fn.nan_to_null, float("nan"), "double") is None
    assert one(spark, fn.nan_to_null, 1.5, "double") == 1.5
    assert one(spark, fn.zero_if_missing, None, "double") == 0.0
    assert one(spark, fn.zero_if_missing, float("nan"), "double") == 0.0


def test_text_within_limits(spark):
    df = spark.createDataFrame([("a" * 200,), ("a" * 201,), (None,), ("",)], "x string")
    assert [r.y for r in df.select(fn.text_within("x", 200).alias("y")).collect()] == \
        [True, False, False, True]


def test_export_file_name_column_and_text_agree(spark):
    month = dt.date(2025, 12, 1)
    for category in [None, "Juegos - Coleccionista ", "A/B\\C d"]:
        df = spark.createDataFrame([(month, category)], "m date, c string")
        col = df.select(fn.export_file_name("m", "c").alias("f")).first().f
        assert col == fn.export_file_name_text(month, category)
    assert fn.export_file_name_text(month, None) == "pronostico_2025-12-01_Todo_el_catálogo.csv"
    assert fn.export_file_name_text(month, "A/B\\C d") == "pronostico_2025-12-01_ABC_d.csv"


def test_display_formats(spark):
    df = spark.createDataFrame([(1234567.0, 8.333333)], "n double, e double")
    row = df.select(fn.format_count("n").alias("n"), fn.format_error("e").alias("e")).first()
    assert row.n == "1,234,567" and row.e == "8.33"


def test_suggested_shuffle_partitions():
    from shelfcast.session import suggested_shuffle_partitions
    assert suggested_shuffle_partitions(0, 8) == 16
    assert suggested_shuffle_partitions(100 * 2**40, 8000) == 409600
