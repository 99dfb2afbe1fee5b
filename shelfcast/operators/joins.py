"""Join helpers that stay correct and balanced when one key is very hot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_fanout(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """``left LEFT JOIN right USING (keys)``, written to survive a skewed right side.

    A left outer join can only split skewed partitions of its left side, and
    here the right (fact) side is the large one. So the result is built as
    an inner join (either side splittable, or a broadcast of the small side)
    plus the left rows with no match, found by an anti-join. The right side is
    cut to the left side's keys first, so when these are few, no more of it is
    shuffled. Right-side columns are NULL on unmatched rows.
    """
    right = right.join(left.select(*keys), keys, "left_semi")
    matched = left.join(right, keys, "inner")
    right_keys = right.select(*keys).distinct()
    unmatched = left.join(right_keys, keys, "left_anti")
    for field in right.schema.fields:
        if field.name not in keys:
            unmatched = unmatched.withColumn(field.name, F.lit(None).cast(field.dataType))
    return matched.unionByName(unmatched.select(*matched.columns))
