"""Every job that writes text: format, order and the refusal to replace output unasked."""

from __future__ import annotations

import glob

import pytest

from batchlens.plans import retail as RT
from batchlens.plans import shapes as S
from batchlens.plans import terms as W
from batchlens.plans import traffic as R
from batchlens.plans import transit as T
from batchlens.sources.tables import read_table


def _lines(path: str, sep: str = "\n") -> list[str]:
    raw = "".join(open(p, encoding="utf-8", newline="").read() for p in sorted(glob.glob(f"{path}/part-*")))
    parts = raw.split(sep)
    assert parts[-1] == ""
    return parts[:-1]


def test_first_line_per_day_text(spark, sf, out_dir):
    T.write_transit_first_line_per_day(spark, sf, f"{out_dir}/f")
    want = [r.line for r in T.transit_first_line_per_day(spark, sf).orderBy("day_key").collect()]
    assert _lines(f"{out_dir}/f") == want


def test_hour07_text(spark, sf, out_dir):
    T.write_transit_hour07_count(spark, sf, f"{out_dir}/h")
    want = [f"{r.hour_key}\t{r.n}" for r in T.transit_hour07_count(spark, sf).orderBy("hour_key").collect()]
    assert _lines(f"{out_dir}/h") == want


def test_substitution_text(spark, sf, out_dir):
    RT.write_cold_item_substitution(spark, sf, f"{out_dir}/s")
    want = [f"{r.label}\t{r.probe}" for r in RT.cold_item_substitution(spark, sf).orderBy("seq").collect()]
    assert _lines(f"{out_dir}/s") == want


def test_recommendation_text_keeps_empty_lists(spark, sf, out_dir):
    RT.write_outfit_recommendation(spark, sf, f"{out_dir}/r")
    want = [f"{r.label} {','.join(r.items)}" for r in RT.outfit_recommendation(spark, sf).orderBy("seq").collect()]
    got = _lines(f"{out_dir}/r", "\r\n")
    assert got == want and any(line.endswith(" ") for line in got)
    with pytest.raises(Exception):
        RT.write_outfit_recommendation(spark, sf, f"{out_dir}/r")


def test_term_totals_text(spark, sf, out_dir):
    W.write_term_totals(spark, sf, f"{out_dir}/t")
    got = sorted(_lines(f"{out_dir}/t"))
    assert got == sorted(f"{r.total}\t{r.term}" for r in W.term_totals(spark, sf).collect())


@pytest.mark.parametrize(
    "parse,table",
    [
        (T.parse_swipes, "transit_lines"),
        (R.parse_traffic, "traffic_lines"),
        (W.parse_terms, "term_lines"),
        (S.parse_rectangles, "rect_lines"),
        (RT.parse_purchases, "purchases"),
    ],
    ids=["swipes", "traffic", "terms", "rectangles", "purchases"],
)
def test_strict_parsing_fails_on_the_odd_rows(spark, odd, parse, table):
    lenient = parse(read_table(spark, odd, table))
    assert lenient.rejects.count() > 0
    with pytest.raises(Exception, match="unreadable"):
        parse(read_table(spark, odd, table), on_error="fail").rows.collect()


@pytest.mark.parametrize(
    "job,table",
    [
        (T.write_transit_parse, "transit_lines"),
        (R.write_traffic_parse, "traffic_lines"),
        (W.write_term_parse, "term_lines"),
        (S.write_rectangle_classify, "rect_lines"),
    ],
    ids=["swipes", "traffic", "terms", "rectangles"],
)
def test_parse_jobs_store_rows_and_quarantine(spark, odd, out_dir, job, table):
    job(spark, odd, f"{out_dir}/rows", f"{out_dir}/bad")
    rows = spark.read.parquet(f"{out_dir}/rows").count()
    bad = spark.read.parquet(f"{out_dir}/bad")
    assert "reason" in bad.columns and bad.count() > 0
    assert rows + bad.count() == read_table(spark, odd, table).count()
    with pytest.raises(Exception, match="unreadable"):
        job(spark, odd, f"{out_dir}/rows2", f"{out_dir}/bad2", on_error="fail")
