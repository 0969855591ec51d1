"""Run one job over a folder of landed tables and write or show its result.

    python -m thermograph <job> <data_dir> [--output PATH] [--show N]
"""

from __future__ import annotations

import argparse

from thermograph.plans.registry import JOBS
from thermograph.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="thermograph", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the landed <table>.parquet files")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"thermograph-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
