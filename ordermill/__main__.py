"""Command line: publish a mart snapshot for a run key.

    spark-submit --py-files ordermill.zip -m ordermill publish \\
        --source /data/raw --target /data/marts --mart mart_part_month_metrics --key 2024-06-01T00

Exits with status 1 for an unknown mart or an unsafe key, before anything is written.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ordermill")
    sub = parser.add_subparsers(dest="command", required=True)
    pub = sub.add_parser("publish", help="build a mart and publish its CSV snapshot for a run key")
    pub.add_argument("--source", required=True, help="folder with one <table>.parquet per raw table")
    pub.add_argument("--target", required=True, help="folder holding the mart snapshots")
    pub.add_argument("--mart", required=True)
    pub.add_argument("--key", required=True, help="run key, e.g. the hour of the run")
    args = parser.parse_args(argv)

    from ordermill.plans import marts
    from ordermill.sinks.snapshots import check_key

    if args.mart not in marts.MARTS:
        print(f"unknown mart {args.mart!r}; choose one of {sorted(marts.MARTS)}", file=sys.stderr)
        return 1
    try:
        check_key(args.key)
    except ValueError as err:
        print(err, file=sys.stderr)
        return 1

    from ordermill.session import build_session

    spark = build_session()
    row = marts.publish(spark, args.source, args.mart, args.key, args.target).first()
    print(f"{row.mart} {row.partition_key}: {row.row_count} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
