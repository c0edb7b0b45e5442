"""The command line lists every job and runs one end to end."""

from __future__ import annotations

import os
import subprocess
import sys

from batchlens.cli import available_jobs

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_every_job_is_listed():
    jobs = available_jobs()
    assert len(jobs) >= 60
    assert "transit_class_day_count" in jobs and "word_count_stream" in jobs
    assert not any(name.startswith("write_") for name in jobs)


def test_run_writes_parquet(data_root, tmp_path):
    out = tmp_path / "days"
    done = subprocess.run(
        [sys.executable, "-m", "batchlens", "run", "transit_class_day_count", "--root", f"{data_root}/sf0.001",
         "--out", str(out), "--master", "local[2]", "--checkpoint-dir", str(tmp_path / "ckpt")],
        cwd=REPO, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))
