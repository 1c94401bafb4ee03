"""Run one job from the command line.

    spark-submit -m turnstile top_customers /data/gym/raw --show 20
    python -m turnstile load_gym_store /data/gym/raw --out /data/gym/store

The job's result is shown, or written as Parquet with ``--save PATH``. Jobs
that write tables take ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from turnstile.plans import activity, changes, derived, ingest, invoices, lookups, reports, whatif
from turnstile.sources import layout
from turnstile.streaming import jobs as streams

MODULES = [reports, invoices, activity, lookups, derived, ingest, changes, whatif, layout, streams]


def available_jobs() -> dict:
    """Public functions taking (spark, root, ...) and returning a DataFrame, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "root"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="turnstile", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("root", help="folder with one Parquet dataset per raw table")
    parser.add_argument("--out", help="folder for the tables a job writes")
    parser.add_argument("--save", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from turnstile.session import RECOMMENDED_CONF, build_session

    if args.master:
        spark = build_session(args.master)
    else:
        builder = SparkSession.builder.appName(f"turnstile-{args.job}")
        for key, value in RECOMMENDED_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    fn = jobs[args.job]
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.root, **kwargs)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
