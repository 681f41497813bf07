"""Run one named job and write its result as parquet.

    spark-submit --py-files feedlane.zip feedlane/__main__.py JOB DATA_DIR OUTPUT [--mode overwrite]
    python -m feedlane JOB DATA_DIR OUTPUT            (local session)

DATA_DIR holds the landed tables (change_messages.parquet, feed_responses.parquet,
change_log.parquet).  The session comes from spark-submit's configuration;
on a cluster it must name a shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from feedlane.plans import feed, loads, reports, topic

MODULES = (topic, feed, reports, loads)


def jobs() -> dict:
    """Every public job function of the plan modules, by name."""
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                params = list(inspect.signature(fn).parameters.values())
                rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
                if [p.name for p in params[:2]] == ["spark", "data_dir"] and rest_optional:
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    known = jobs()
    parser = argparse.ArgumentParser(prog="feedlane", description="Run one named change-feed job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"feedlane-{args.job}").getOrCreate()
    known[args.job](spark, args.data_dir).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
