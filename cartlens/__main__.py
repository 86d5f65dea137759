"""Command line: list the jobs, or run one over a data folder.

    python -m cartlens list
    python -m cartlens run cart_size_distribution /data/shop --show 20
    python -m cartlens run user_behavior_features /data/shop --out /data/features

``--out`` writes the result as Parquet (the folder must not exist yet).
Session settings come from ``cartlens.session.DEFAULT_CONF`` plus any
``--conf key=value`` pairs; the master comes from spark-submit or ``--master``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cartlens.plans import actions, ads, cards, catalog, profiles, ratings

_MODULES = (actions, ads, cards, catalog, profiles, ratings)

#: Functions of the same form that only load a table for the jobs.
_LOADERS = {"actions", "ad_requests", "card_lines", "card_records", "current_ratings", "mailing_list", "rating_sheet", "shoppers"}


def jobs() -> dict:
    """Every public job of the plan modules: functions of (spark, data_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in _LOADERS:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master")
    run.add_argument("--conf", action="append", default=[], help="key=value session setting")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            summary = (fn.__doc__ or "").strip().split("\n\n")[0].replace("\n", " ")
            print(f"{name}: {summary}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m cartlens list'")

    from cartlens.session import build_session

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(app_name=f"cartlens-{args.job}", master=args.master, conf=conf)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
