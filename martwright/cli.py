"""The command line: ``python -m martwright``, or ``spark-submit martwright/__main__.py``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs import database, recovery, staging
from martwright.jobs.mart import Mart, Run
from martwright.jobs.refresh import Gate, Refresh
from martwright.plans import rules
from martwright.queries.index import all_queries
from martwright.session import build_session
from martwright.sources.inputs import InputFolder
from martwright.sources.layouts import LAYOUTS

# The same layout that the run log reports read.
_LOG_FORMAT = "[%(asctime)s] [%(levelname)-8s] [%(name)s] %(message)s"


def _export(argument: str) -> tuple[str, str]:
    source, _, path = argument.partition("=")
    if source not in LAYOUTS or not path:
        raise argparse.ArgumentTypeError(
            f"expected SOURCE=PATH, with one of {', '.join(LAYOUTS)}"
        )
    return source, path


def _output_result(result: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=60)
    return 0


def _finalize_run(mart: Mart, run: Run) -> int:
    """Copy a successful run to the database, if there is one, and give the exit code."""
    print(f"Run {run.run_id}: {run.status}")
    for name, value in run.figures.items():
        print(f"  {name}: {value}")
    if not run.succeeded:
        print(f"  stopped in {run.failed_stage}: {run.error_message}")
        return 1
    exported = database.export(
        mart.snapshot(), database.Database.configured(mart.spark)
    )
    print(f"  database: {exported}")
    return 0


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild a mart from the four sources, behind the health check and the quality gate."""
    mart = Mart(spark, options.mart)
    inputs = InputFolder(spark, options.folder, dict(options.export))
    gate = None
    if not options.no_gate:
        checks = rules.load_rules(inputs, options.rule_set)
        gate = Gate(checks, not options.skip_health_checks, not options.soft_gate)
    refresh = Refresh(mart, inputs, gate)
    return _finalize_run(
        mart, recovery.resume(refresh) if options.resume else refresh.execute()
    )


def _replay(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild a mart from the raw copies that an earlier run stored in it."""
    mart = Mart(spark, options.mart)
    return _finalize_run(mart, recovery.replay(mart, options.run_id))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Stage tab-separated files as raw tables, and count what became of their lines."""
    return _output_result(
        staging.ingest_files(Mart(spark, options.mart), dict(options.export)), options
    )


def _show(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show a published table, or list the tables of a mart with their folders."""
    snapshot = Mart(spark, options.mart).snapshot(options.version)
    if options.table:
        return _output_result(snapshot.read(options.table), options)
    print(f"Version {snapshot.version}, published by run {snapshot.run_id}")
    for table in sorted(snapshot.tables):
        print(table, *snapshot.paths(table), sep="\n    ")
    return 0


def _sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Query a mart in Spark SQL, where a table such as star/fact_sales is star_fact_sales."""
    Mart(spark, options.mart).snapshot(options.version).create_views()
    return _output_result(spark.sql(options.statement), options)


def _compact(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rewrite tables that streams or incremental loads have appended to into few files."""
    with Mart(spark, options.mart).publishing() as publication:
        for table in options.table:
            publication.compact(table)
    return 0


def _get_query_parameters(query: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run one of the ready-made reports and jobs."""
    query = all_queries()[options.query]
    settings = {
        one.name: getattr(options, one.name) for one in _get_query_parameters(query)
    }
    return _output_result(query(spark, options.folder, **settings), options)


def _infer_option_kwargs(default) -> dict:
    """How to parse an option, going by its default value."""
    if isinstance(default, bool):
        return {"action": "store_true"}
    if isinstance(default, tuple):
        return {"nargs": "+"}
    if isinstance(default, date):
        return {"type": type(default).fromisoformat}
    return {"type": str if default is None else type(default)}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martwright", description="Run a sales data mart."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not name one"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    folder, mart, version, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    folder.add_argument("folder", help="the folder of input tables")
    mart.add_argument("mart", help="the folder of the mart")
    version.add_argument("--version", type=int, help="an earlier version of the mart")
    result.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    result.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    def command(
        group, name: str, described_by: Callable, *parents
    ) -> argparse.ArgumentParser:
        text = inspect.getdoc(described_by)
        return group.add_parser(
            name, help=text.splitlines()[0], description=text, parents=parents
        )

    def job(action: Callable, *parents) -> argparse.ArgumentParser:
        added = command(commands, action.__name__.lstrip("_"), action, *parents)
        added.set_defaults(action=action)
        return added

    export = {
        "type": _export,
        "metavar": "SOURCE=PATH",
        "help": "a tab-separated file or folder",
    }
    refresh = job(_refresh, folder, mart)
    refresh.add_argument("--export", action="append", default=[], **export)
    refresh.add_argument(
        "--rule-set", nargs="+", default=["default"], help="the rules to apply"
    )
    refresh.add_argument(
        "--skip-health-checks", action="store_true", help="allow empty sources"
    )
    refresh.add_argument(
        "--soft-gate", action="store_true", help="publish despite rule errors"
    )
    refresh.add_argument(
        "--no-gate", action="store_true", help="check nothing before publishing"
    )
    refresh.add_argument(
        "--resume", action="store_true", help="carry on with a stopped run"
    )
    job(_replay, mart).add_argument("run_id")
    job(_ingest, mart, result).add_argument("export", nargs="+", **export)
    job(_show, mart, version, result).add_argument("table", nargs="?")
    job(_sql, mart, version, result).add_argument("statement")
    job(_compact, mart).add_argument("table", nargs="+")

    names = job(_run).add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in all_queries().items():
        options = command(names, name, query, folder, result)
        for one in _get_query_parameters(query):
            flag = f"--{one.name.replace('_', '-')}"
            parsing = _infer_option_kwargs(one.default)
            options.add_argument(
                flag, default=one.default, help="default: %(default)s", **parsing
            )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format=_LOG_FORMAT, datefmt="%Y-%m-%d %H:%M:%S")
    logging.getLogger("martwright").setLevel(logging.INFO)
    return options.action(build_session(options.master), options)
