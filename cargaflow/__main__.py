"""Command line: run one job over a folder of stored tables.

    python -m cargaflow JOB FOLDER [--state PATH] [--out PATH] [--show N] [--master URL]
    python -m cargaflow --list

The job's result is written as Parquet to ``--out`` when given, otherwise its
row count is printed (and ``--show`` rows). Jobs that keep state (snapshots,
outbox, audit table) continue from the ``--state`` folder and write there; without
it they start anew and write under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cargaflow.plans import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cargaflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--state", help="shared folder in which a job finds what its last run left")
    parser.add_argument("--show", type=int, default=0)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; --list shows the jobs")
    if args.state and "state" not in inspect.signature(available[args.job]).parameters:
        parser.error(f"{args.job} keeps no state")
    from cargaflow.session import build_session

    spark = build_session(args.master)
    df = available[args.job](spark, args.folder, **({"state": args.state} if args.state else {}))
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        print(f"{df.count()} rows")
        if args.show:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
