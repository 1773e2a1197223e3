"""Run one job from the command line and write or show its result.

    python -m dockflow system_summary /data/tables --out /data/out/system_summary
    python -m dockflow --list
"""

from __future__ import annotations

import argparse

from dockflow.plans import JOBS
from dockflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dockflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet (default: show 20 rows)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root")
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.root)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
