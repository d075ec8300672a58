"""Command line: ``python -m shelfcast list`` or ``run JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect

from shelfcast.jobs import JOBS
from shelfcast.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfcast")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job on a data folder")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=0, help="print the first N result rows")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (inspect.getdoc(JOBS[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return

    spark = build_session()
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count(), "rows")


if __name__ == "__main__":
    main()
