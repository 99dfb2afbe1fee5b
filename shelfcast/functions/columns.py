"""Scalar column functions.

Every function takes and returns ``Column`` objects built from
``pyspark.sql.functions`` so the work stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label used for an export that covers every category.
WHOLE_CATALOGUE_LABEL = "Todo el catálogo"
# Prefix and suffix of finance export file names.
EXPORT_PREFIX = "pronostico_"
EXPORT_SUFFIX = ".csv"
# Status of a newly opened problem.
PENDING_STATUS = "pendiente"
# Model version stamped on published forecasts unless told otherwise.
DEFAULT_MODEL_VERSION = "v1.0"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def derive_city(name) -> Column:
    """Text before the first space (U+0020), or the whole name without one.

    No trimming or cleaning: a leading ``!`` stays and two-word cities keep
    their first word only. NULL stays NULL.
    """
    return F.substring_index(_col(name), " ", 1)


def truncate_reason(comment, n: int = 200) -> Column:
    """First ``n`` characters (code points) of a comment."""
    return F.substring(_col(comment), 1, n)


def clip_nonnegative(x) -> Column:
    """Floor at zero; NULL stays NULL (``greatest`` would turn it into 0)."""
    c = _col(x)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def nan_to_null(x) -> Column:
    """NaN becomes NULL, so averages skip it as pandas would."""
    c = _col(x)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def zero_if_missing(x) -> Column:
    """NULL or NaN become 0.0 (how the stand-in model reads a feature)."""
    c = _col(x).cast("double")
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def is_evaluated(actual="actual") -> Column:
    """True when a forecast has a usable actual: non-null and not NaN."""
    c = _col(actual)
    return c.isNotNull() & ~F.isnan(c)


def abs_error(predicted="predicted", actual="actual") -> Column:
    """Absolute error; NULL when either side is NULL."""
    return F.abs(_col(predicted) - _col(actual))


def text_within(text, max_len: int) -> Column:
    """Non-null text of at most ``max_len`` characters (code points)."""
    c = _col(text)
    return c.isNotNull() & (F.char_length(c) <= max_len)


def safe_label(label) -> Column:
    """Export label: spaces become underscores, path separators are removed."""
    c = F.replace(_col(label), F.lit(" "), F.lit("_"))
    c = F.replace(c, F.lit("/"), F.lit(""))
    return F.replace(c, F.lit("\\"), F.lit(""))


def export_file_name(month, category) -> Column:
    """``pronostico_<yyyy-MM-dd>_<label>.csv``; NULL category means the whole catalogue."""
    label = F.coalesce(_col(category), F.lit(WHOLE_CATALOGUE_LABEL))
    return F.concat(F.lit(EXPORT_PREFIX), F.date_format(_col(month), "yyyy-MM-dd"),
                    F.lit("_"), safe_label(label), F.lit(EXPORT_SUFFIX))


def export_file_name_text(month, category: str | None) -> str:
    """The same file name as ``export_file_name``, for one (month, category) on the driver."""
    label = WHOLE_CATALOGUE_LABEL if category is None else category
    label = label.replace(" ", "_").replace("/", "").replace("\\", "")
    return f"{EXPORT_PREFIX}{month.isoformat()}_{label}{EXPORT_SUFFIX}"


def format_error(x, decimals: int = 2) -> Column:
    """Display form of an error: fixed decimals, for screens only."""
    return F.format_string(f"%.{decimals}f", _col(x))


def format_count(x) -> Column:
    """Display form of a count with thousands separators."""
    return F.format_number(_col(x), 0)


def format_metric(x, decimals: int | None = 2) -> Column:
    """Display form of a metric: errors with ``decimals`` places, counts (``None``) grouped."""
    return format_count(x) if decimals is None else format_error(x, decimals)


def coerce_types(df, schema):
    """Cast ``df`` to ``schema`` by name (ids truncate to integers, measures to double).

    Under ANSI mode a value that cannot be cast (text in a number column,
    NaN into an integer) fails the job rather than turning silently NULL.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
