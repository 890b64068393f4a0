"""Command line: run one job over a folder of input tables.

    python -m rxtrends JOB TABLES_DIR [--out PATH] [--format parquet|csv] [--show N]

JOB is one of the names printed by ``python -m rxtrends --list``. Without
``--out`` the first rows are shown. Jobs that maintain stored tables need
``spark.checkpoint.dir`` set to a folder every executor can reach, for
example ``--conf spark.checkpoint.dir=/shared/rxtrends`` with spark-submit.
"""

from __future__ import annotations

import argparse
import sys

from rxtrends.jobs.catalog import JOBS
from rxtrends.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rxtrends", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.tables:
        parser.error("give a job name from --list and a tables folder")
    spark = build_session()
    df = JOBS[args.job](spark, args.tables)
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
