"""Reports, audits and analyses of hourly web access logs.

Fixed options, such as directories and internal scanner addresses, can be saved in a file, one per
line, and passed as @file.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from logtally import commands
from logtally.catalog import QUERIES
from logtally.plans.upkeep.search_index import INDEXED_FIELDS
from logtally.session import get_or_create_session
from logtally.settings import FINANCE_LOGIN, DEFAULT_NOISE, LoginPage, Noise
from logtally.sources.hours import format_hour, parse_hour
from logtally.workspace import temporary_workspace

_COMMANDS = (
    commands.daily_counts,
    commands.hourly_counts,
    commands.by_ip,
    commands.by_host,
    commands.login_audit,
    commands.daily_audits,
    commands.all_audits,
    commands.morning_audits,
    commands.all_hosts,
    commands.serve_runs,
    commands.publish,
    commands.pseudonymise,
    commands.index,
    commands.find,
    commands.keep_malformed,
    commands.ingest,
    commands.reload,
    commands.update_counts,
    commands.archive,
    commands.age,
    commands.watch,
    commands.query,
)


def hour(text: str) -> str:
    return format_hour(parse_hour(text))


def count(text: str) -> int:
    if int(text) < 1:
        raise ValueError(f"{text} is not above zero")
    return int(text)


def _required_option(help_text: str, arg_type: Callable = str) -> dict:
    return {"help": help_text, "type": arg_type, "required": True}


# argparse settings for each command parameter. Names without leading dashes are positional.
_OPTIONS = {
    "--logs": {
        **_required_option("folders of hourly log files; reports also take a table"),
        "nargs": "+",
    },
    "--data": _required_option("the folder of Parquet tables"),
    "--out": _required_option("the folder for reports"),
    "--table": _required_option("the folder of the stored table"),
    "--filename": _required_option("the report's name"),
    "--start": _required_option("the first hour, yyyyMMddHH", hour),
    "--end": _required_option("the last hour, yyyyMMddHH, included", hour),
    "--days-ago": _required_option("how many days to count back", count),
    "--hours": _required_option("how many full hours to count back", count),
    "--ip": _required_option("the calling address, exactly as logged"),
    "--host": _required_option("the host, exactly as logged"),
    "--first-day": _required_option("yyyy-MM-dd", date.fromisoformat),
    "--last-day": _required_option("yyyy-MM-dd, included", date.fromisoformat),
    "--delete-before": _required_option("the first day to keep", date.fromisoformat),
    "--mask-before": _required_option(
        "the first day to keep unmasked", date.fromisoformat
    ),
    "--start-date": {
        "help": "count back from this day's start",
        "type": date.fromisoformat,
    },
    "--now": {
        "help": "the time on the logs' clock, if not local",
        "type": datetime.fromisoformat,
    },
    "--lenient": {"help": "also count damaged lines", "action": "store_true"},
    "--preview": {"help": "show the first 20 rows", "action": "store_true"},
    "--every": {"help": "keep running and look this often, as in '1 minute'"},
    "--save": {"help": "store the result as Parquet in this new folder"},
    "stream": {"help": "what the table holds", "choices": commands.STREAMS},
    "field": {"help": "what to look for", "choices": INDEXED_FIELDS},
    "value": {"help": "the address or host, exactly as logged"},
    "name": {"help": "see the command 'list'", "choices": QUERIES, "metavar": "name"},
    "arguments": {"help": "the query's own arguments, as name=value", "nargs": "*"},
}
_NOISE_OPTIONS = {
    "--noise-addresses": {
        "help": "your scanners",
        "nargs": "*",
        "default": DEFAULT_NOISE.addresses,
    },
    "--noise-agents": {
        "help": "your monitors",
        "nargs": "*",
        "default": DEFAULT_NOISE.agents,
    },
    "--keep-unknown": {
        "help": "keep requests without address or agent",
        "action": "store_true",
    },
}
_PAGE_OPTIONS = {
    "--audit-name": {
        "help": "names the stored audits",
        "default": FINANCE_LOGIN.audit_name,
    },
    "--login-host": {"help": "the login page's host", "default": FINANCE_LOGIN.host},
    "--login-path": {"help": "the login page's path", "default": FINANCE_LOGIN.path},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before starting Spark, then run the command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        print(
            "\n".join(
                f"{name:31}{_get_docstring_summary(query)}"
                for name, query in QUERIES.items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("logtally").setLevel(logging.INFO)
    try:
        values = [
            _resolve_argument(args, name) for name in _get_parameter_names(args.command)
        ]
        spark = get_or_create_session(
            f"logtally {args.command.__name__}", args.local_cores
        )
        with temporary_workspace(spark):
            args.command(spark, *values)
    except (ValueError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "logtally", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--local-cores", type=count, help="run on this machine, on so many cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    options = {
        flag.lstrip("-").replace("-", "_"): {flag: spec}
        for flag, spec in _OPTIONS.items()
    }
    options |= {"noise": _NOISE_OPTIONS, "page": _PAGE_OPTIONS}
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = _get_docstring_summary(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in _get_parameter_names(command):
            for flag, spec in options[parameter].items():
                subparser.add_argument(flag, **spec)
    subparsers.add_parser("list", help="List the standing queries.").set_defaults(
        command=None
    )
    return parser


def _resolve_argument(args: argparse.Namespace, parameter: str) -> object:
    if parameter == "noise":
        return Noise(
            tuple(args.noise_addresses), tuple(args.noise_agents), args.keep_unknown
        )
    if parameter == "page":
        return LoginPage(args.audit_name, args.login_host, args.login_path)
    return getattr(args, parameter)


def _get_parameter_names(command: Callable) -> list[str]:
    """Return a command's parameter names, excluding the leading SparkSession."""
    return list(inspect.signature(command).parameters)[1:]


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
