"""Run one of the ready-made text jobs, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fleetlake.llm import jobs
from fleetlake.session import cluster_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested job, creating a Spark session if none is provided."""
    parser = argparse.ArgumentParser(
        prog="python -m fleetlake.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("tables", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](
        spark or cluster_session(f"fleetlake {args.job}"), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
