"""Run one job from the command line or spark-submit.

    python -m farehop round_trips /data/weekends --out /data/out/round_trips
    spark-submit --py-files farehop.zip -m farehop collect_legs /data/weekends

Without --out the first rows are shown; with it the result is written as
Parquet to a new folder (the command never overwrites).
"""

import argparse
import inspect
import sys

from farehop import jobs
from farehop.session import build_session


def available_jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    }


def main(argv=None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="farehop", description="Run a farehop job over a data folder.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"farehop-{args.job}")
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
