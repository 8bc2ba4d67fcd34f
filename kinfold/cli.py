"""Run Kinfold's jobs on a survey archive."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from kinfold.jobs import JOBS
from kinfold.plans.extract.request import ExtractRequest
from kinfold.plans.ingest.delivery import Delivery, import_delivery
from kinfold.session import build_session
from kinfold.sources.tables import save_table


def _setting(text: str) -> tuple[str, object]:
    """Parse `name=value`, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kinfold", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="show what a job does and which settings it takes"
    )
    run_parser = subparsers.add_parser("run", help="run a job")
    import_parser = subparsers.add_parser(
        "import",
        help="build an archive from CSV files",
        description=inspect.getdoc(Delivery),
    )

    for subparser in (describe_parser, run_parser):
        subparser.add_argument(
            "job", choices=JOBS, metavar="job", help="a name from `kinfold list`"
        )
    for subparser in (run_parser, import_parser):
        subparser.add_argument(
            "data_dir",
            help="the folder of the archive's tables, or of the job's own input",
        )
        subparser.add_argument(
            "--set", type=_setting, action="append", default=[], metavar="NAME=VALUE"
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not give one"
        )
    run_parser.add_argument(
        "--output", help="the folder for the outputs of a job that writes any"
    )
    run_parser.add_argument(
        "--result",
        help="a folder to store the returned table in; without it, its first rows are shown",
    )
    return parser


def _validate_settings(
    parser: argparse.ArgumentParser, target: Callable, /, *args, **settings
) -> None:
    """Exit if the settings do not match the signature of `target`, to fail fast before Spark starts."""
    try:
        inspect.signature(target).bind(*args, **settings)
    except TypeError as error:
        parser.error(f"{target.__name__} {error}")


def _run(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    settings = dict(args.set, **({"output_dir": args.output} if args.output else {}))
    _validate_settings(parser, job, None, args.data_dir, **settings)
    if "request" in settings:
        request = (
            settings["request"]
            if "variables" in settings["request"]
            else {"variables": settings["request"]}
        )
        settings["request"] = ExtractRequest.from_settings(**request)
    result = job(
        build_session(f"kinfold {args.job}", args.master), args.data_dir, **settings
    )
    if args.result:
        save_table(result, args.result)
    else:
        result.show()


def _describe_job(name: str) -> None:
    print(inspect.getdoc(JOBS[name]))
    for parameter in inspect.signature(JOBS[name]).parameters.values():
        if parameter.default is not parameter.empty and parameter.name != "output_dir":
            default = json.dumps(
                parameter.default, default=lambda request: request.variables
            )
            print(f"  --set {parameter.name}=...  (default: {default})")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("kinfold").setLevel(logging.INFO)
    if args.command == "list":
        for name, job in sorted(JOBS.items()):
            print(f"{name:35} {inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "describe":
        _describe_job(args.job)
    elif args.command == "run":
        _run(parser, args)
    else:
        _validate_settings(parser, Delivery, **dict(args.set))
        delivery = Delivery(**dict(args.set))
        tables = import_delivery(
            build_session("kinfold import", args.master), delivery, args.data_dir
        )
        print(f"Imported {', '.join(tables) or 'nothing'}")
