"""Command-line interface with one subcommand per job and options derived from its signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallframe import plans
from tallframe.errors import Diverged, NotEnoughData
from tallframe.jobs import (
    analysis,
    classification,
    discovery,
    loading,
    regression,
    selection,
)
from tallframe.jobs.scoring import score
from tallframe.session import build_session
from tallframe.streaming import scoring, totals
from tallframe.streaming.files import await_all


def named_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str
) -> DataFrame:
    """Run a named query on a folder of tables and write its result as Parquet."""
    queries = plans.catalog()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    queries[name].run(spark, data_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


COMMANDS: dict[str, Callable[..., Any]] = {
    "load": loading.load,
    "column-statistics": analysis.column_statistics,
    "row-matrix": analysis.row_matrix,
    "linear-regression": regression.linear_regression,
    "regression-bootstrap": regression.regression_bootstrap,
    "isotonic-regression": regression.isotonic_regression,
    "logistic-regression": classification.logistic_regression,
    "multinomial-regression": classification.multinomial_regression,
    "sparse-multinomial": classification.sparse_multinomial_regression,
    "linear-svm": classification.linear_svm,
    "naive-bayes": classification.naive_bayes,
    "decision-tree": classification.decision_tree,
    "tree-cross-validation": selection.tree_cross_validation,
    "kmeans": discovery.kmeans,
    "kmeans-selection": selection.kmeans_selection,
    "topics": discovery.topics,
    "factorization": discovery.factorization,
    "itemsets": discovery.itemsets,
    "association-rules": discovery.rules,
    "score": score,
    "stream-scores": scoring.score_lines,
    "stream-item-totals": totals.track_item_totals,
    "stream-column-summary": totals.track_column_summary,
    "query": named_query,
}


def integer_pairs(text: str) -> dict[int, int]:
    """Parse a string such as ``3:4,7:2`` into a dict of integers."""
    return dict(map(int, pair.split(":")) for pair in text.split(","))


def _job_parameters(job: Callable[..., Any]) -> list[inspect.Parameter]:
    return [p for p in inspect.signature(job).parameters.values() if p.name != "spark"]


def _add_option(
    parser: argparse.ArgumentParser, name: str, hint: Any, default: Any
) -> None:
    if isinstance(hint, types.UnionType):
        hint = typing.get_args(hint)[0]
    if hint is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(hint) is tuple:
        kwargs = {"type": typing.get_args(hint)[0], "nargs": "+"}
    else:
        kwargs = {"type": integer_pairs if typing.get_origin(hint) is Mapping else hint}
    if default is inspect.Parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": default, "help": "default: %(default)r"}
    parser.add_argument(
        "--" + name.removesuffix("_path").replace("_", "-"), dest=name, **kwargs
    )


def _build_epilog(job: Callable[..., Any]) -> str:
    """Build a command's help epilog, describing its settings or listing the available queries."""
    if job is named_query:
        queries = sorted(plans.catalog().items())
        return "\n".join(
            f"{name}\n    {inspect.getdoc(query.run)}" for name, query in queries
        )
    defaults = (parameter.default for parameter in _job_parameters(job))
    classes = (base for default in defaults for base in type(default).__mro__)
    docstrings = (
        inspect.getdoc(base) for base in classes if dataclasses.is_dataclass(base)
    )
    return "\n\n".join(dict.fromkeys(docstrings))


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Dataclass parameters expand to one option per field."""
    parser = argparse.ArgumentParser(
        prog="tallframe", description="Analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command, job in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "'")
        subparser = subparsers.add_parser(
            command,
            help=summary,
            description=summary,
            epilog=_build_epilog(job).replace("``", "'"),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        hints = typing.get_type_hints(job)
        for parameter in _job_parameters(job):
            if not dataclasses.is_dataclass(parameter.default):
                _add_option(
                    subparser, parameter.name, hints[parameter.name], parameter.default
                )
                continue
            field_hints = typing.get_type_hints(type(parameter.default))
            for name, default in dataclasses.asdict(parameter.default).items():
                _add_option(subparser, name, field_hints[name], default)
        subparser.add_argument(
            "--show", type=int, default=0, help="print this many result rows"
        )
    return parser


def _resolve_argument(parameter: inspect.Parameter, options: Mapping[str, Any]) -> Any:
    if not dataclasses.is_dataclass(parameter.default):
        return options[parameter.name]
    fields = {
        field.name: options[field.name]
        for field in dataclasses.fields(parameter.default)
    }
    return dataclasses.replace(parameter.default, **fields)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command to completion."""
    options = vars(build_parser().parse_args(argv))
    job = COMMANDS[options["command"]]
    job_kwargs = {
        parameter.name: _resolve_argument(parameter, options)
        for parameter in _job_parameters(job)
    }
    spark = SparkSession.getActiveSession() or build_session(
        f"tallframe {options['command']}"
    )
    try:
        # Unwrap the job so that insufficient data raises instead of returning an empty DataFrame.
        result = inspect.unwrap(job)(spark, **job_kwargs)
    except (Diverged, NotEnoughData) as exc:
        raise SystemExit(f"tallframe {options['command']}: {exc}") from exc
    if not isinstance(result, DataFrame):
        await_all(result)
    elif options["show"]:
        result.show(options["show"], truncate=False)
