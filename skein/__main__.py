"""Command line: list the queries, or run one over a folder of tables.

    python -m skein list
    python -m skein run consumer_lag /data/tables /data/out/consumer_lag --show 20
"""

from __future__ import annotations

import argparse

from skein.catalog import QUERIES
from skein.session import build_session, size_for_input


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skein")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query names")
    run = sub.add_parser("run", help="run a query and write its result as Parquet")
    run.add_argument("query", choices=sorted(QUERIES))
    run.add_argument("root", help="folder holding the input tables as <name>.parquet")
    run.add_argument("out", help="folder to write the result to")
    run.add_argument("--show", type=int, default=0, help="also print this many rows")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    run.add_argument("--cores", type=int, default=None,
                     help="cores of the cluster, for sizing shuffles to the input "
                          "(default: the session's default parallelism)")
    run.add_argument("--no-sizing", action="store_true",
                     help="keep the session's shuffle and split settings as configured")
    run.add_argument("--job-dir", default=None,
                     help="streaming queries: go on from this job folder, or start it")
    run.add_argument("--files-per-batch", type=int, default=None,
                     help="streaming queries: most files that one micro-batch reads")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(QUERIES):
            print(name)
        return
    spark = build_session(f"skein-{args.query}", master=args.master)
    if not args.no_sizing:
        size_for_input(spark, args.root, args.cores)
    streaming = {k: v for k, v in (("job_dir", args.job_dir), ("files_per_batch", args.files_per_batch)) if v}
    result = QUERIES[args.query](spark, args.root, **streaming)
    result.write.mode("overwrite").parquet(args.out)
    if args.show:
        spark.read.parquet(args.out).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
