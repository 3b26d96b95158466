"""Load, validate and analyse the well-being survey.

Exit status: 0 success, 1 crash, 2 bad usage, 3 missing input, 4 failed data test.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tallywell import commands
from tallywell.catalogue import all_queries, public_functions, summary
from tallywell.functions.times import TIME_FORMATS
from tallywell.operators.checks import DataTestError
from tallywell.plans.model_checks import SURVEY_MODELS
from tallywell.plans.models import MODELS
from tallywell.session import build_session

log = logging.getLogger("tallywell")

BAD_USAGE, MISSING_INPUT, FAILED_TEST = 2, 3, 4
_EXIT_STATUS = {
    FileExistsError: BAD_USAGE,
    FileNotFoundError: MISSING_INPUT,
    DataTestError: FAILED_TEST,
}

_OPTION_HELP = {
    "batch": "Parquet file or folder of feed messages",
    "codebook": "Parquet table of question, spelling and answer",
    "countries": "Parquet table of the known countries",
    "csv": "CSV file, glob, or folder of .csv exports",
    "data": "dataset folder",
    "database": "catalog database of the raw table and the models",
    "downloads": "folder of ZIP archives",
    "every": "keep running, with a batch this often, such as '1 minute'; else stop when caught up",
    "extract": "folder for the CSV files",
    "inbox": "folder to watch",
    "lake": "Parquet folder of the latest snapshot",
    "landing": "folder of CSV files",
    "messages": "folder of the message log, as stream-feed writes it",
    "model": "folder of the treatment model",
    "name": "a query that the list command names",
    "only": "the models to test",
    "output": "Parquet folder for the result",
    "quarantine": "Parquet folder for the rows that are set aside",
    "rejected": "Parquet folder for the list of archives that give no responses",
    "report": "folder for the report, as Parquet",
    "rows": "the number of rows to show",
    "rows_per_file": "the rows that a full file holds",
    "select": "the models to build",
    "state": "folder in which the job remembers its progress",
    "strict_header": "fail on a header that departs from the declared one",
    "table": "table, as database.table",
    "test_from": "first day of the test rows, such as 2025-05-01",
    "time_formats": "the time formats to accept",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public function in `tallywell.commands`, plus `list`."""
    choices = {
        "name": all_queries(),
        "only": SURVEY_MODELS,
        "select": MODELS,
        "time_formats": TIME_FORMATS,
    }
    parser = argparse.ArgumentParser(prog="tallywell", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name the queries.").set_defaults(run=None)
    for name, command in public_functions(commands).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=summary(command), description=summary(command)
        )
        subparser.set_defaults(run=command)
        for param in list(inspect.signature(command).parameters.values())[1:]:
            kwargs = {"help": _OPTION_HELP[param.name], **_arity(param)}
            if param.name in choices:
                kwargs |= {
                    "choices": list(choices[param.name]),
                    "metavar": param.name.upper(),
                }
            subparser.add_argument("--" + param.name.replace("_", "-"), **kwargs)
    return parser


def _arity(param: inspect.Parameter) -> dict[str, object]:
    if param.default is param.empty:
        return {"required": True}
    if param.default is False:
        return {"action": "store_true"}
    if param.annotation is int:
        return {"default": param.default, "type": int}
    return {
        "default": param.default,
        "nargs": "+" if isinstance(param.default, tuple) else None,
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("run")
    spark_settings = options.pop("conf")
    if command is None:
        for name, query in all_queries().items():
            print(f"{name:30}{summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(
        dict(setting.partition("=")[::2] for setting in spark_settings)
    )
    try:
        result_df = command(spark, **options)
    except tuple(_EXIT_STATUS) as error:
        log.error("%s", error)
        return _EXIT_STATUS[type(error)]
    if result_df is not None:
        result_df.show(truncate=40)
    return 0
