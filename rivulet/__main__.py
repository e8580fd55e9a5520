"""Run one job and write its result.

    python -m rivulet <module>.<job> <data_dir> <output_path> [--format parquet|csv|json] [--show N]

``<module>`` is a module of ``rivulet.plans`` (behavior, reports, report_windows,
lateness, words, temperature, people, patterns, ages) or of ``rivulet.streaming``
(jobs); ``<job>`` is a function of ``(spark, data_dir)`` in it.  Under
``spark-submit`` the session takes its master and settings from the submit
command; otherwise it runs locally on all cores.
"""

from __future__ import annotations

import argparse
import importlib

from rivulet.session import build_session

PACKAGES = ("rivulet.plans", "rivulet.streaming")


def resolve(name: str):
    module_name, _, job = name.rpartition(".")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        if hasattr(module, job):
            return getattr(module, job)
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rivulet", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=0, help="also print the first N rows")
    args = parser.parse_args(argv)
    spark = build_session(master=None, app=f"rivulet {args.job}")
    result = resolve(args.job)(spark, args.data_dir)
    result.write.mode("overwrite").format(args.format).save(args.output)
    if args.show:
        spark.read.format(args.format).load(args.output).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
