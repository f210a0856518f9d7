"""Command line: run one job over a data folder and show its result.

    python -m velocast --list
    python -m velocast network_profile /data/raw --show 20
"""

from __future__ import annotations

import argparse
import inspect
import logging

from velocast.plans import (
    calendar,
    geography,
    history,
    merges,
    mix,
    models,
    moments,
    refresh,
    snapshots,
    states,
    stations,
    weather,
)

MODULES = (snapshots, stations, history, geography, states, weather, calendar, mix, moments, merges, models, refresh)


def jobs() -> dict:
    """Every public job of the plan modules: functions whose first two parameters are spark, data_dir."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            try:
                params = list(inspect.signature(fn).parameters)
            except (TypeError, ValueError):
                continue
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="velocast", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    from pyspark.sql import SparkSession

    logging.basicConfig(level=logging.INFO)
    builder = SparkSession.builder.appName(f"velocast-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    table[args.job](spark, args.data_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
