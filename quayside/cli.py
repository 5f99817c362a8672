"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import pkgutil
from collections.abc import Mapping, Sequence

from quayside.catalog import Job, discover_jobs
from quayside.errors import RefusedLoadError, SchemaError, ScratchSpaceError
from quayside.session import build_session


class _AddDecoder(argparse.Action):
    def __call__(self, parser, namespace, value, option_string=None) -> None:
        suffix, _, import_path = value.partition("=")
        namespace.decoders = {
            **(namespace.decoders or {}),
            suffix: pkgutil.resolve_name(import_path),
        }


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.add_argument(
        "--input-dir", required=True, help="folder that holds the input tables"
    )
    subparser.add_argument(
        "--save-as",
        metavar="PATH",
        help="write the result to a new folder instead of showing it",
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        option = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if parameter.name == "decoders":
            subparser.add_argument(
                option,
                action=_AddDecoder,
                metavar="ENDING=MODULE:FUNCTION",
                help="may be repeated",
            )
        elif isinstance(default, bool):
            subparser.add_argument(option, action="store_true")
        else:
            arg_type = str if default is None else type(default)
            subparser.add_argument(
                option, type=arg_type, default=default, help="default: %(default)s"
            )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="quayside", description="Run one job on a folder of input tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job selected on the command line, then save or show its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_as")
    try:
        result = job(build_session(), **options)
    except (
        SchemaError,
        RefusedLoadError,
        ScratchSpaceError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        raise SystemExit(f"{job.__name__}: {error}") from error
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
