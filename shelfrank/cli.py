"""Command-line interface to list jobs, run a job, export scores, or start the nightly run."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from shelfrank import clock
from shelfrank.functions.times import to_utc, start_of_day
from shelfrank.jobs import JOBS, JOB_MODULES, Job, discover_jobs
from shelfrank.plans.exports import export_scores
from shelfrank.plans.nightly import nightly_run
from shelfrank.schemas import OUTPUT_TABLES
from shelfrank.session import start_session
from shelfrank.settings import DEFAULT_RUN, RunSettings
from shelfrank.sources.inputs import Sources, resolve_output_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 0 on success, 1 if an input or setting is invalid."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    try:
        settings = (
            RunSettings.from_toml(options.settings.read_text())
            if options.settings
            else DEFAULT_RUN
        )
        handler = {"nightly": _nightly, "export": _export, "run": _run}[options.command]
        handler(start_session(options.master), options, settings)
    except (ValueError, OSError) as error:
        print(f"shelfrank: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--settings", type=Path, help="TOML file with run, scoring and alert settings"
    )
    common_parser.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )
    common_parser.add_argument(
        "--run-time",
        type=lambda text: to_utc(datetime.fromisoformat(text)),
        default=clock.now(),
        help="ISO time of the run, UTC unless stated; repeat it to restart a run (default: now)",
    )

    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Rank electronic components on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all jobs")

    nightly_parser = subparsers.add_parser(
        "nightly",
        parents=[common_parser],
        help="score the catalog into the output tables",
    )
    nightly_parser.add_argument("--listings", required=True, help="path or table name")
    nightly_parser.add_argument("--demand", required=True, help="path or table name")
    nightly_parser.add_argument(
        "--output",
        required=True,
        help="folder or catalog database of the output tables",
    )

    export_parser = subparsers.add_parser(
        "export",
        parents=[common_parser],
        help="score a table of your own into CSV files",
    )
    export_parser.add_argument("--components", required=True, help="path or table name")
    export_parser.add_argument(
        "--output", required=True, help="folder whose earlier export is replaced"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run any job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    input_group = run_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--data", help="folder that holds all input tables")
    input_group.add_argument(
        "--source", action="append", metavar="NAME=LOCATION", help="one input table"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a keyword of the job",
    )
    run_parser.add_argument(
        "--save", help="table that the result replaces; without it a preview is printed"
    )
    return parser


def _list_jobs() -> None:
    for module in JOB_MODULES:
        print(f"\n{inspect.getdoc(module).splitlines()[0]}")
        for name, job in discover_jobs(module).items():
            print(f"  {name:26}{inspect.getdoc(job).splitlines()[0]}".replace("``", ""))


def _nightly(
    spark: SparkSession, options: argparse.Namespace, settings: RunSettings
) -> None:
    sources = {"listings": options.listings, "demand": options.demand}
    summary_df = nightly_run(
        spark,
        sources,
        run_time=options.run_time,
        settings=settings,
        target=options.output,
    )
    summary_df.orderBy("score_rank", "pn").show(10, truncate=False)


def _export(
    spark: SparkSession, options: argparse.Namespace, settings: RunSettings
) -> None:
    target = None if settings.dry_run else options.output
    export_scores(
        spark,
        {"components": options.components},
        settings=settings.scoring,
        target=target,
    )


def _run(
    spark: SparkSession, options: argparse.Namespace, settings: RunSettings
) -> None:
    job = JOBS[options.job]
    sources: Sources = options.data or _pairs(options.source)
    kwargs = build_job_kwargs(job, _pairs(options.set), options.run_time, settings)
    output_table = options.save and resolve_output_table(
        spark, options.save, sources, OUTPUT_TABLES
    )
    result_df = job(spark, sources, **kwargs)
    if output_table and not settings.dry_run:
        output_table.replace(result_df)
    else:
        result_df.show()


def build_job_kwargs(
    job: Job, overrides: Mapping[str, str], run_time: datetime, settings: RunSettings
) -> dict[str, Any]:
    """Build a job's keyword arguments from string ``overrides``, falling back to the run time and settings.

    Raises ``ValueError`` if custom scoring settings are given to a job that does not accept them. In a dry run,
    ``target`` is omitted for jobs without a ``dry_run`` parameter, so they write to the scratch directory.
    """
    defaults = inspect.getfullargspec(job).kwonlydefaults or {}
    if unknown_keys := sorted(set(overrides) - set(defaults)):
        raise ValueError(
            f"{job.__name__} has no keyword {unknown_keys[0]}; it takes {sorted(defaults)}"
        )
    settings_by_type = {type(value): value for value in (settings, settings.alerts)}
    if settings.scoring != DEFAULT_RUN.scoring:
        if "settings" not in defaults:
            raise ValueError(
                f"{job.__name__} cannot use the scoring settings; leave them out"
            )
        settings_by_type[type(settings.scoring)] = settings.scoring
    today = run_time.date()
    time_kwargs = {
        "run_time": run_time,
        "now": run_time,
        "cutoff": start_of_day(today),
        "today": today,
        "last": today,
    }

    def resolve_value(name: str, default: Any) -> Any:
        if name in overrides:
            return _parse_value(
                overrides[name], (time_kwargs | {"first": today}).get(name, default)
            )
        return time_kwargs.get(name) or settings_by_type.get(
            type(default), getattr(settings, name, default)
        )

    kwargs = {name: resolve_value(name, default) for name, default in defaults.items()}
    if settings.dry_run and "dry_run" not in kwargs:
        kwargs.pop("target", None)
    return kwargs


def _parse_value(text: str, default: Any) -> Any:
    """Parse text as an ISO date or datetime, JSON, or a plain string, depending on the type of ``default``."""
    if isinstance(default, date):
        return type(default).fromisoformat(text)
    if isinstance(default, str):
        return text
    try:
        value = json.loads(text)
    except json.JSONDecodeError:
        if default is None:
            return text
        raise ValueError(f"{text!r} is not a JSON value") from None
    return type(default)(**value) if is_dataclass(default) else value


def _pairs(entries: Sequence[str]) -> dict[str, str]:
    if malformed := [entry for entry in entries if "=" not in entry]:
        raise ValueError(f"expected NAME=VALUE, got {malformed[0]!r}")
    return dict(entry.split("=", 1) for entry in entries)
