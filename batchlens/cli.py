"""Command line: list the jobs, load raw log files into a table, or run a job over a folder of tables.

    python -m batchlens list
    python -m batchlens load transit_lines --root /data/tables --files /logs/swipes '/logs/late/*.csv'
    python -m batchlens run transit_class_day_count --root /data/tables --show 20
    python -m batchlens run word_top_k --root /data/tables --out /data/out/top_words --checkpoint-dir /shared/ckpt

A job is any function of ``(spark, root, ...)`` in the ``batchlens.plans`` and
``batchlens.streaming.jobs`` modules whose name does not start with ``write_``.
With ``--out`` the result is stored as Parquet; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from batchlens.plans import baskets, cell_state, cells, files, forecast, new_words, outfit_model, recommender_quality, retail, shapes, terms, traffic, transit, words
from batchlens.session import build_session
from batchlens.sources.tables import table_path
from batchlens.sources.text import load_logs
from batchlens.streaming import jobs as stream_jobs

MODULES = [
    transit, forecast, traffic, terms, words, new_words, shapes, retail, recommender_quality, baskets, outfit_model, cells, cell_state, files, stream_jobs,
]


def available_jobs() -> dict[str, Callable]:
    """Every job function, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if name.startswith(("_", "write_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="batchlens", description="Run batch analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    load = sub.add_parser("load", help="load raw log files into a table of numbered lines")
    load.add_argument("table", choices=["transit_lines", "traffic_lines", "prose_lines"])
    load.add_argument("--root", required=True, help="folder to store the table in (the table must not exist)")
    load.add_argument("--files", required=True, nargs="+", help="files, folders or globs")
    load.add_argument("--base", default="", help="folder that file names are given relative to")
    load.add_argument("--master", help="Spark master, for example local[8]")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding the input tables as <name>.parquet")
    run.add_argument("--out", help="store the result as Parquet here (must not exist)")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", help="Spark master, for example local[8]")
    run.add_argument("--checkpoint-dir", help="shared folder for checkpoints and materialised tables")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.command == "load":
        load_logs(build_session("batchlens", args.master), args.files, args.base).write.parquet(table_path(args.root, args.table))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'batchlens list'")
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session("batchlens", args.master, **conf)
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0
