"""One key holding a third of all rows: results stay whole and right.

AQE's skew thresholds are lowered so its skew handling actually engages on
test-sized data; answers are compared with brute-force counts.
"""

from __future__ import annotations

import pytest

from shelfcast.operators import feedback as fb
from tests.builders import D, T, forecast, frame


@pytest.fixture
def skew_conf(spark):
    keys = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_pair_in_problem_report_and_latest(spark, skew_conf):
    hot = [forecast(i, 1, 1, D(2024 + (i % 2), 1 + i % 12, 1), float(i), 0.0, float(i))
           for i in range(3000)]
    cold = [forecast(10_000 + i, 2 + i % 50, 1, D(2025, 1, 1), 1.0, 0.0, 1.0)
            for i in range(6000)]
    fc = frame(spark, "forecasts", hot + cold).repartition(8)
    items = spark.createDataFrame([(i, f"item {i}", 1, "C") for i in range(1, 60)],
                                  "item_id bigint, item_name string, category_id bigint, category_name string")
    shops = spark.createDataFrame([(1, "s", "s")], "shop_id bigint, shop_name string, city string")
    problems = frame(spark, "problem_log", [(1, 1, 1, "hot", "pendiente", T(2025, 1, 1)),
                                            (2, 2, 1, "cold", "pendiente", T(2025, 1, 2)),
                                            (3, 58, 1, "none", "pendiente", T(2025, 1, 3))])
    report = fb.problem_report(problems, items, shops, fc)
    per_id = {r.id: r["count"] for r in report.groupBy("id").count().collect()}
    assert per_id == {1: 3000, 2: 120, 3: 1}
    dist = fb.problem_distribution(problems, items, shops, fc).first()
    assert dist.n_rows == 3121
    latest = {r.id: r.abs_error for r in fb.problem_report_latest(problems, items, shops, fc).collect()}
    assert latest[1] == 2999.0 and latest[3] is None
