"""Staging and text round trips."""

from __future__ import annotations

import pytest

from batchlens.plans import files as Fl
from batchlens.sources.staging import stage_dataset
from batchlens.sources.tables import read_table
from oracle import assert_same_rows


def test_roundtrip_keeps_every_line_in_order(spark, out_dir):
    # Made-up lines covering empty, blank, carriage-return and multi-byte text.
    lines = ["first", "", "   ", "tab\there", "cr\rinside", "汉字 and ｆｕｌｌ", "last"]
    df = spark.createDataFrame(list(enumerate(lines)), "seq bigint, line string").repartition(3)
    back = Fl.text_roundtrip(df, f"{out_dir}/t")
    assert [r.line for r in back.orderBy("pos").collect()] == lines
    assert [r.pos for r in back.orderBy("pos").collect()] == list(range(1, len(lines) + 1))


@pytest.mark.parametrize("root_name", ["sf", "odd"])
def test_roundtrip_matches_reference_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same_rows(Fl.lines_text_roundtrip(spark, root), root, Fl.LINES_TEXT_ROUNDTRIP_SQL)


@pytest.mark.parametrize("cache", [False, True])
def test_staging_returns_identical_copy(spark, odd, cache):
    staged = Fl.dataset_staging(spark, odd, cache=cache)
    original = read_table(spark, odd, "purchases")
    assert staged.schema.simpleString() == original.schema.simpleString()
    assert staged.exceptAll(original).count() == 0 and original.exceptAll(staged).count() == 0
    assert_same_rows(staged, odd, Fl.STAGED_PURCHASES_SQL)


def test_staging_refuses_existing_path_unless_replacing(spark, odd, out_dir):
    df = read_table(spark, odd, "purchases")
    stage_dataset(df, f"{out_dir}/s")
    with pytest.raises(Exception):
        stage_dataset(df, f"{out_dir}/s")
    assert stage_dataset(df, f"{out_dir}/s", mode="overwrite").count() == df.count()
