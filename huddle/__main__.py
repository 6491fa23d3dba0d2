"""Run one job from the command line.

    python -m huddle features.build_labelled_features /data/season --out /data/out/labelled
    python -m huddle evaluation.roc_auc /data/season --show 5

The job is named ``<module>.<function>`` of ``huddle.plans``; it reads the
tables below the data folder. With ``--out`` the result is written as parquet,
otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m huddle", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module.function of huddle.plans, e.g. features.build_player_features")
    parser.add_argument("data_dir", help="folder holding <table>.parquet for each input table")
    parser.add_argument("--out", help="write the result as parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"huddle.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"huddle {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
