"""Run one report over a data folder and write or show it.

    python -m tifo REPORT DATA_DIR [--out PATH] [--format csv|parquet] [--show N]

The session takes its settings from spark-submit or the environment; the
library's own settings (UTC wall-clock time, adaptive execution) are added.
"""

from __future__ import annotations

import argparse

from tifo.reports import REPORTS
from tifo.session import build_session
from tifo.sources.files import write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tifo", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the report to this new folder")
    parser.add_argument("--format", default="csv", choices=["csv", "parquet"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"tifo-{args.report}")
    df = REPORTS[args.report](spark, args.data_dir)
    if args.out:
        write_table(df, args.out, args.format)
        print(f"wrote {args.report} to {args.out}")
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
