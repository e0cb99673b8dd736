"""Command-line interface: `python -m fitloom list` or `python -m fitloom run JOB INPUT OUTPUT`."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from fitloom.plans.catalog import get_all_jobs
from fitloom.session import build_session
from fitloom.sources.outputs import OutputFolder


def run_job(
    spark: SparkSession,
    job: Callable,
    input_path: str,
    output_dir: str,
    **job_kwargs: object,
) -> str:
    """Run a job with `job_kwargs` as extra arguments and return its output path.

    A batch job's return value is published as the `result` table. A streaming job returns the
    table it maintains, which is not copied.
    """
    parameters = inspect.signature(job).parameters
    if "output_dir" in parameters:
        job_kwargs["output_dir"] = output_dir
    result = job(spark, input_path, **job_kwargs)
    if "feed_dir" in parameters:
        return output_dir
    output = OutputFolder(spark, output_dir)
    output.write_table("result", result)
    return output.require("result")


def parse_setting(text: str) -> tuple[str, object]:
    """Parse `NAME=VALUE`, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_all_jobs()
    parser = argparse.ArgumentParser(prog="fitloom")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job with its purpose")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=jobs, metavar="job")
    run_parser.add_argument(
        "input", help="the folder of tables or files that the job reads"
    )
    run_parser.add_argument("output", help="the folder that receives the job's outputs")
    run_parser.add_argument(
        "--master", help="a Spark master URL, unless started by spark-submit"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=parse_setting,
        metavar="NAME=VALUE",
        help="a further argument of the job, such as max_depth=12",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    else:
        spark = build_session(args.master)
        print(run_job(spark, jobs[args.job], args.input, args.output, **dict(args.set)))


if __name__ == "__main__":
    main()
