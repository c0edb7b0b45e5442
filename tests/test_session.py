"""The library never chooses a storage folder on its own."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_materialising_without_a_checkpoint_folder_is_refused(tmp_path):
    script = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {REPO!r})
        from pyspark.sql import SparkSession
        from batchlens.session import checkpoint_root
        spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
        try:
            checkpoint_root(spark)
        except RuntimeError as err:
            print("REFUSED", err)
        spark.sparkContext.setCheckpointDir({str(tmp_path / "shared")!r})
        print("ROOT", checkpoint_root(spark))
        spark.stop()
        """
    )
    # An empty configuration folder keeps installed Spark defaults out of the fresh session.
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    env = dict(os.environ, SPARK_CONF_DIR=str(conf_dir))
    done = subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "REFUSED spark.checkpoint.dir is not set" in done.stdout
    assert f"ROOT file:{tmp_path / 'shared'}/" in done.stdout
