"""Run one named job over a folder of shop tables.

    python -m shoplens top_customers /data/shop              # print the result
    python -m shoplens monthly_sales /data/shop --out /data/results/monthly   # write Parquet
    python -m shoplens --list
"""

from __future__ import annotations

import argparse
import inspect

from shoplens.plans import catalog
from shoplens.session import build_session


def jobs() -> dict[str, object]:
    return {name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
            if fn.__module__ == catalog.__name__ and not name.startswith("_")}


def main() -> None:
    parser = argparse.ArgumentParser(prog="shoplens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args()
    if args.list or not args.job:
        for name, fn in sorted(jobs().items()):
            print(name)
        return
    spark = build_session(args.master)
    result = jobs()[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
