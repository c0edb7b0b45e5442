"""The recommender's score on held-out matching sets against reference SQL and by hand."""

from __future__ import annotations

import pytest

from batchlens.plans import recommender_quality as Q
from oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_evaluation_matches_reference_sql(spark, data_root, folder):
    assert_same_rows(Q.outfit_recommendation_evaluation(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", Q.OUTFIT_EVALUATION_SQL)


def test_label_in_its_own_list_is_skipped(spark):
    # Made-up lists: x's list names x itself before the two wanted items.
    ranked = spark.createDataFrame([("p", "x", 1), ("p", "a", 2), ("p", "c", 3), ("p", "b", 4)], "probe string, item_id string, rank int")
    truth = spark.createDataFrame([("x", "a"), ("x", "b"), ("y", "z")], "label string, item_id string")
    probes = spark.createDataFrame([("x", "p"), ("y", "q")], "label string, probe string")
    got = {r.label: r for r in Q.average_precision(truth, probes, ranked).collect()}
    assert tuple(got["x"])[1:] == (2, 3, 2, pytest.approx((1 + 2 / 3) / 2))
    assert tuple(got["y"])[1:] == (1, 0, 0, 0.0)
    assert Q.mean_average_precision(Q.average_precision(truth, probes, ranked)) == pytest.approx(5 / 12)
