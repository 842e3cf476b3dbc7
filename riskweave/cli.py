"""Command-line interface: ``python -m riskweave <job> --source <folder> [--output <folder>]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from riskweave.config import load_config
from riskweave.errors import RiskweaveError
from riskweave.plans import (
    deliveries,
    encoding,
    evaluation,
    experiments,
    exploration,
    exports,
    feature_table,
    ingest,
    lineage,
    lookups,
    monitoring,
    scoring,
    steps,
    training,
)
from riskweave.scratch import scratch_scope
from riskweave.session import build_session
from riskweave.sources.workspace import Workspace
from riskweave.streaming import jobs as streaming

JOB_MODULES = (
    deliveries,
    ingest,
    exploration,
    lineage,
    feature_table,
    lookups,
    encoding,
    training,
    experiments,
    scoring,
    evaluation,
    monitoring,
    streaming,
    exports,
    steps,
)
JOBS = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single job, print its result and optionally save it."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        _run_job(args)
    except RiskweaveError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_job(args: argparse.Namespace) -> None:
    overrides = {"output_dir": args.output, "csv_dir": args.csv, "tags": dict(args.tag)}
    config = load_config(
        args.config, **{name: value for name, value in overrides.items() if value}
    )
    spark = build_session(f"riskweave {args.job}")
    with scratch_scope(spark):
        result = JOBS[args.job](spark, args.source, config)
        if args.save_as:
            result = Workspace(spark, args.source, config).publish(args.save_as, result)
        result.show(args.rows, truncate=40)


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _parse_tag(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n\n".join(
        "\n".join(
            [
                _docstring_summary(module),
                *(
                    f"  {name:34}{_docstring_summary(JOBS[name])}"
                    for name in module.__all__
                ),
            ]
        )
        for module in JOB_MODULES
    )
    parser = argparse.ArgumentParser(
        "riskweave",
        epilog=jobs_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--source",
        required=True,
        help="folder of the input tables, or catalog:<schema>",
    )
    parser.add_argument(
        "--output",
        help="folder for tables, models and checkpoints; a rerun on it resumes",
    )
    parser.add_argument(
        "--csv", help="CSV files to read in place of the table of delivered lines"
    )
    parser.add_argument(
        "--config",
        help="TOML, JSON or YAML file with the settings that differ from the defaults",
    )
    parser.add_argument(
        "--tag",
        type=_parse_tag,
        action="append",
        default=[],
        help="KEY=VALUE to record with training runs",
    )
    parser.add_argument(
        "--save-as",
        metavar="TABLE",
        help="also store the whole result in the output folder",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    return parser
