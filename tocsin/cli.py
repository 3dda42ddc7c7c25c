"""Command-line interface: one subcommand per named query, with the query's keyword-only parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
from collections.abc import Mapping, Sequence
from datetime import datetime

from tocsin.plans.catalogue import QUERIES, Query
from tocsin.scratch import scratch_scope
from tocsin.session import build_session

# Keyword arguments for add_argument(), keyed by the query parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "datetime": {
        "type": datetime.fromisoformat,
        "help": "an ISO time; UTC unless it names a zone",
    },
    "Model": {
        "type": pkgutil.resolve_name,
        "help": "a function from prompt to answer, as module:name",
    },
    "Patterns": {
        "type": json.loads,
        "help": "a JSON object from flag name to regular expression",
    },
    "Sequence[str]": {"nargs": "*"},
    "Sequence[Matcher]": {
        "nargs": 3,
        "action": "append",
        "metavar": ("LABEL", "TEST", "OPERAND"),
    },
}


def build_parser(queries: Mapping[str, Query] = QUERIES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tocsin", description="Run one named query on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in queries.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing its start",
        )
        for parameter in inspect.signature(query).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    required=parameter.default is parameter.empty,
                    **_ARGPARSE_KWARGS_BY_TYPE[
                        parameter.annotation.removesuffix(" | None")
                    ],
                )
    return parser


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Query] = QUERIES
) -> None:
    """Run one query, then delete its scratch tables. Job output is also deleted unless ``--output`` is set."""
    options = vars(build_parser(queries).parse_args(argv))
    name = options.pop("query")
    result_path = options.pop("result")
    spark = build_session(f"tocsin {name}")
    with scratch_scope():
        result_df = queries[name](spark, **options)
        if result_path:
            result_df.write.parquet(result_path)
        else:
            result_df.show(truncate=60)
