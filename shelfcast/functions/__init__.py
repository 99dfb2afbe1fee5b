"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from shelfcast.functions.columns import (
    abs_error, clip_nonnegative, derive_city, export_file_name, format_count,
    format_error, format_metric, is_evaluated, nan_to_null, safe_label, text_within, truncate_reason,
    zero_if_missing,
)

__all__ = [
    "abs_error", "clip_nonnegative", "derive_city", "export_file_name", "format_count",
    "format_error", "format_metric", "is_evaluated", "nan_to_null", "safe_label", "text_within",
    "truncate_reason", "zero_if_missing",
]
