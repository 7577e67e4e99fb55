"""Run one lakeloom job from the command line.

    python -m lakeloom JOB TABLES_DIR [--output PATH] [--master URL] [--show N]

JOB is a job name such as ``extract_incremental`` or ``stuck_runs_report``
(``python -m lakeloom --list`` prints them all).  The result is written as
Parquet to ``--output`` when given, otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lakeloom.jobs import (analyst_reports, config_reports, customer_reports, extracts, history_reports,
                           run_log_reports, source_reports, views)

JOB_MODULES = [analyst_reports, config_reports, customer_reports, run_log_reports, extracts, views, history_reports, source_reports]


def available_jobs() -> dict:
    from lakeloom.streaming import jobs as streams

    found = {}
    for module in JOB_MODULES + [streams]:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if (fn.__module__ == module.__name__ and names[:2] == ["spark", "tables_dir"] and optional_rest
                    and not name.startswith("_")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lakeloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job or missing TABLES_DIR: {args.job!r}")
    from lakeloom.session import build_session

    spark = build_session(args.master)
    df = jobs[args.job](spark, args.tables_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
