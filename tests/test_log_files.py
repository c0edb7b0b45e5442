"""Raw log files become numbered lines: part order, several folders, globs, odd names and odd lines."""

from __future__ import annotations

import os

from batchlens.cli import main
from batchlens.plans import transit as T

# Made-up log files: plain ones, and one stored as parts that sort differently by name and by number.
FILES = {
    "a/x 1+2.log": "header\n\n  padded \n",
    "b/big.csv/part-2.txt": "second\nsecond\n",
    "b/big.csv/part-10.txt": "third\r\n",
    "b/big.csv/part-1.txt": "first\n",
    "b/线路.log": "last",
}
LINES = [
    ("a/x 1+2.log", 1, 1, "header"), ("a/x 1+2.log", 2, 2, ""), ("a/x 1+2.log", 3, 3, "  padded "),
    ("b/big.csv", 1, 4, "first"), ("b/big.csv", 2, 5, "second"), ("b/big.csv", 3, 6, "second"), ("b/big.csv", 4, 7, "third\r"),
    ("b/线路.log", 1, 8, "last"),
]


def _write(base: str) -> None:
    for name, text in FILES.items():
        os.makedirs(os.path.dirname(f"{base}/{name}"), exist_ok=True)
        with open(f"{base}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)


def test_job_starts_from_raw_files(spark, odd, out_dir, monkeypatch):
    lines = spark.read.parquet(f"{odd}/transit_lines.parquet")
    lines.orderBy("seq").select("line").write.text(f"{out_dir}/logs/swipes.csv")
    monkeypatch.setattr("batchlens.cli.build_session", lambda *a, **b: spark)
    assert main(["load", "transit_lines", "--root", f"{out_dir}/tables", "--files", f"{out_dir}/logs"]) == 0
    got, want = (T.transit_all_class_day_count(spark, root).collect() for root in (f"{out_dir}/tables", odd))
    assert sorted(got) == sorted(want)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
