"""Command-line entry point for the corpus jobs: ``python -m shelfrank.llm JOB --data FOLDER --save TABLE``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from shelfrank.jobs import discover_jobs
from shelfrank.llm import jobs
from shelfrank.session import start_session
from shelfrank.sources.inputs import resolve_output_table

JOBS = discover_jobs(jobs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and save or preview its result."""
    parser = argparse.ArgumentParser(
        prog="shelfrank.llm",
        description="Prepare text for language-model training.",
        epilog="\n".join(
            f"{name:22}{inspect.getdoc(job).replace('``', '')}"
            for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--data",
        required=True,
        help="folder or database with the tables documents and labels",
    )
    parser.add_argument(
        "--save", help="table that the result replaces; without it a preview is printed"
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    args = parser.parse_args(argv)
    spark = start_session(args.master)
    output_table = args.save and resolve_output_table(
        spark, args.save, args.data, ["documents", "labels"]
    )
    result_df = JOBS[args.job](spark, args.data)
    if output_table:
        output_table.replace(result_df)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
