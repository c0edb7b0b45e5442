"""File jobs: staging a dataset in cluster storage, and a plain-text round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.session import scratch_path
from batchlens.sources.staging import stage_dataset
from batchlens.sources.tables import read_table
from batchlens.sources.text import number_lines, read_lines, write_lines


def dataset_staging(spark: SparkSession, root: str, cache: bool = False) -> DataFrame:
    """Stage the purchase history under the checkpoint folder and return the stored copy."""
    return stage_dataset(read_table(spark, root, "purchases"), scratch_path(spark, "staged-purchases"), cache=cache)


def text_roundtrip(lines: DataFrame, path: str, order_by: str = "seq", mode: str = "error") -> DataFrame:
    """Write ``line`` as UTF-8 text files in ``order_by`` order, read them back, number them.

    Returns ``pos, line``: ``pos`` is the 1-based position in reading order over
    the written files.  Lines are separated by ``\\n`` only, so a carriage
    return inside a line survives byte for byte.
    """
    write_lines(lines, path, "line", order_by, mode=mode)
    back = read_lines(lines.sparkSession, path, line_sep="\n")
    return number_lines(back, "pos").select("pos", "line")


def lines_text_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Round-trip every prose line through plain text files."""
    return text_roundtrip(read_table(spark, root, "prose_lines"), scratch_path(spark, "prose-text"))


LINES_TEXT_ROUNDTRIP_SQL = "SELECT row_number() OVER (ORDER BY seq) AS pos, line FROM prose_lines"

STAGED_PURCHASES_SQL = "SELECT seq, user_id, item_id, day FROM purchases"
