"""Run one job over a data folder and write its result as Parquet.

    python -m ledgerspark <job> <data_dir> <out_path> [--master local[8]] [--csv]
    python -m ledgerspark report_from_csv <invoices.csv> <tiers.csv> <out_path> --csv
    python -m ledgerspark compare_report_files <first.csv> <second.csv> <out_path>

``job`` is the name of any job function in ``ledgerspark.plans`` taking
``(spark, data_dir)``, for example ``invoice_subtotal_report``, or of one that
reads two files.  With ``--csv`` the result is one headed CSV file.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerspark.plans import analytics, approx, clean_invoices, exports, feeds, files, invoice_views, lookup, quality, reconcile, report
from ledgerspark.session import build_session
from ledgerspark.sources.csv import write_csv_single

MODULES = [report, invoice_views, lookup, quality, reconcile, feeds, exports, approx, analytics, clean_invoices]
FILE_JOBS = {"report_from_csv": files.report_from_csv, "compare_report_files": files.compare_report_files}


def jobs() -> dict:
    """Every public function of the plan modules whose first two parameters are (spark, data_dir)."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs() | FILE_JOBS))
    parser.add_argument("inputs", nargs="+", help="the data folder, or the two files")
    parser.add_argument("out_path")
    parser.add_argument("--master", default=None)
    parser.add_argument("--csv", action="store_true", help="write one CSV file instead of Parquet")
    args = parser.parse_args()
    if len(args.inputs) != (2 if args.job in FILE_JOBS else 1):
        parser.error(f"{args.job} takes {'two files' if args.job in FILE_JOBS else 'one data folder'}")
    spark = build_session(app_name=f"ledgerspark-{args.job}", master=args.master)
    result = (jobs() | FILE_JOBS)[args.job](spark, *args.inputs)
    if args.csv:
        write_csv_single(result, args.out_path)
    else:
        result.write.mode("overwrite").parquet(args.out_path)
    spark.stop()


if __name__ == "__main__":
    main()
