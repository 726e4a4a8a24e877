"""Command line: run one job over a data folder and show or save its result.

    python -m marketlens list
    python -m marketlens run monthly_revenue --source /data/shop [--out /data/reports/monthly] [--format csv]
    python -m marketlens run seller_scorecard --source /data/shop --set min_orders=5
    python -m marketlens suite --source /data/shop --out /data/reports

Spark settings come from the usual ``spark-submit``/``SPARK_CONF`` mechanisms;
``--master`` is only for runs outside ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from marketlens import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            names.append(name)
    return sorted(names)


def parameter(text: str) -> tuple[str, object]:
    """``name=value`` with the value as JSON (numbers, true, false) or else plain text."""
    name, found, value = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=job_names())
    run.add_argument("--source", required=True)
    run.add_argument("--out")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--rows", type=int, default=20)
    run.add_argument("--set", type=parameter, action="append", default=[], metavar="NAME=VALUE",
                     help="a parameter of the job")
    run.add_argument("--master")
    suite = sub.add_parser("suite")
    suite.add_argument("--source", required=True)
    suite.add_argument("--out", required=True)
    suite.add_argument("--master")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    from marketlens.session import build_session
    spark = build_session(args.master) if args.master else build_session()
    if args.command == "suite":
        jobs.run_report_suite(spark, args.source, args.out).show(truncate=False)
        return 0
    result = getattr(jobs, args.job)(spark, args.source, **dict(args.set))
    if args.out:
        from marketlens.sources.sinks import export_frame
        export_frame(result, args.out, args.format)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
