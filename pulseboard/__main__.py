"""Command line: run one job over a data folder and show or save its result.

    python -m pulseboard stats_snapshot --data /path/to/tables [--app cafe] [--out /path/out]

Under ``spark-submit`` the cluster's session settings apply; run directly, a
local session on all cores is used.
"""

import argparse
import inspect

from pyspark.sql import SparkSession

from . import jobs

# Session defaults for these jobs: adaptive execution with skew-join splitting,
# and RocksDB for the unbounded (exact distinct) streaming state.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def main() -> None:
    names = sorted(n for n, f in vars(jobs).items() if inspect.isfunction(f) and not n.startswith("_")
                   and f.__module__ == jobs.__name__)
    parser = argparse.ArgumentParser(prog="pulseboard", description="Run a dashboard job over a folder of tables.")
    parser.add_argument("job", choices=names)
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    parser.add_argument("--app", default=None, help="restrict to one app (jobs that take an app)")
    parser.add_argument("--out", default=None, help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args()

    builder = SparkSession.builder.appName(f"pulseboard-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    job = getattr(jobs, args.job)
    kwargs = {"app": args.app} if "app" in inspect.signature(job).parameters and args.app is not None else {}
    result = job(spark, args.data, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
