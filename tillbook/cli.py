"""The ``tillbook`` command: one subcommand per job.

Results are written to the output directory, and a short summary is printed to stdout as JSON
lines. Progress is logged to stderr. The exit code is 0 on success, 1 if input was rejected or a
check failed, and 2 for invalid arguments.
"""

from __future__ import annotations

import argparse
import datetime
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from tillbook.errors import MissingInputError, TillbookError
from tillbook.learning.categories import learn_categories
from tillbook.learning.forecast import forecast_revenue
from tillbook.learning.repeat_purchase import learn_repeat_purchases
from tillbook.learning.segments import learn_segments
from tillbook.operators import baseline, dashboard, profiling
from tillbook.plans import reports
from tillbook.plans.build import build_warehouse
from tillbook.plans.clean import clean_lines
from tillbook.plans.custom import run_sql_files
from tillbook.plans.dashboard import refresh_dashboard
from tillbook.plans.export import export_star_schema
from tillbook.plans.ingest import (
    IngestResult,
    ingest_sheets,
    ingest_workbooks,
    load_delivery,
)
from tillbook.plans.profile import profile_lines
from tillbook.plans.publish import publish_star_schema, compute_control_totals
from tillbook.plans.reanalyse import reanalyse
from tillbook.plans.refresh import refresh_warehouse
from tillbook.plans.repair import repair_warehouse
from tillbook.plans.verify import verify_build
from tillbook.queries.catalog import QUERIES
from tillbook.schema import PASS
from tillbook.session import build_session
from tillbook.sources.deliveries import read_sheets, read_workbooks
from tillbook.sources.lines import read_lines
from tillbook.sources.settings import empty_expected_metrics, read_expected_metrics
from tillbook.sources.table_set import list_obsolete_versions
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import quality, staging, totals
from tillbook.streaming.arrivals import read_line_stream
from tillbook.toolkit.folders import Folder

MAX_DISPLAY_ROWS = 100


def _show(df: DataFrame) -> None:
    json_col = to_json(struct("*"), {"ignoreNullFields": "false"})
    json_rows = df.select(json_col).take(MAX_DISPLAY_ROWS + 1)
    for (line,) in json_rows[:MAX_DISPLAY_ROWS]:
        print(line)
    if len(json_rows) > MAX_DISPLAY_ROWS:
        print(
            f"tillbook: only the first {MAX_DISPLAY_ROWS} rows are shown",
            file=sys.stderr,
        )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _show_and_require_pass(report: reports.Report) -> None:
    _show(report.rows)
    report.require_pass()


def _load_baseline_figures(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the expected metrics. Reject an unknown baseline so a typo cannot silently pass."""
    if not args.figures:
        return empty_expected_metrics(spark)
    expected_df = read_expected_metrics(spark, args.figures)
    if expected_df.filter(col("baseline") == args.baseline).isEmpty():
        raise MissingInputError(
            f"{args.figures} has no figures for the baseline {args.baseline!r}"
        )
    return expected_df


def _show_and_fail_on_rejected(result: IngestResult) -> None:
    _show(result.refused)
    if rejected_count := result.refused.count():
        raise TillbookError(
            f"{rejected_count} of {result.verdicts.count()} files were refused"
        )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load valid CSV sheets or workbooks into a raw table and list the rejected files."""
    if args.sheets.lower().endswith(".xlsx"):
        _show_and_fail_on_rejected(
            ingest_workbooks(read_workbooks(spark, args.sheets), args.output)
        )
    else:
        _show_and_fail_on_rejected(
            ingest_sheets(read_sheets(spark, args.sheets), args.output)
        )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of CSV sheets and workbooks into a raw table, unless any file is rejected."""
    input_files = read_sheets(spark, args.delivery), read_workbooks(
        spark, args.delivery
    )
    _show_and_fail_on_rejected(load_delivery(*input_files, args.output))


def _fingerprint(spark: SparkSession, args: Namespace) -> None:
    """Print the fingerprint of raw lines, which a build can use to verify its input."""
    lines_df = read_lines(spark, args.lines)
    print(json.dumps(profiling.verify_fingerprint(lines_df, args.fingerprint)))


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Profile the coverage and data quality of raw lines."""
    _show(profile_lines(read_lines(spark, args.lines), args.output))


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Normalize, deduplicate and classify raw lines."""
    clean_lines(read_lines(spark, args.lines), args.output)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Build the seven warehouse tables, without reports or export."""
    _show(
        compute_control_totals(
            publish_star_schema(read_lines(spark, args.lines), args.output)
        )
    )


def _build(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline from raw lines to a validated warehouse, reports and export."""
    lines_df = read_lines(spark, args.lines)
    expected_df = _load_baseline_figures(spark, args)
    summary_df = build_warehouse(
        lines_df, expected_df, args.output, args.baseline, args.fingerprint
    )
    _show(summary_df)
    if stage := summary_df.first().failed_stage:
        raise TillbookError(
            f"the build stopped at {stage}; its report is in {args.output}"
        )


def _verify(spark: SparkSession, args: Namespace) -> None:
    """Check that a completed build's files are consistent with each other and the raw lines."""
    _show_and_require_pass(verify_build(read_lines(spark, args.lines), args.build))


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Run the twenty data-quality checks on a warehouse."""
    _show_and_require_pass(
        reports.run_model_checks(Warehouse.open(spark, args.warehouse), args.output)
    )


def _freeze(spark: SparkSession, args: Namespace) -> None:
    """Print a warehouse's headline metrics as a JSON baseline for later builds to match."""
    warehouse = Warehouse.open(spark, args.warehouse)
    metrics_df = baseline.baseline_metrics(
        warehouse, reports.compute_headline_results(warehouse)
    )
    baseline_rows = sorted(
        baseline.freeze_baseline(metrics_df, args.baseline).collect()
    )
    print(json.dumps([row.asDict() for row in baseline_rows], indent=2))


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile a warehouse's headline metrics against one baseline of expected values."""
    warehouse = Warehouse.open(spark, args.warehouse)
    expected_df = _load_baseline_figures(spark, args)
    results = reports.compute_headline_results(warehouse)
    _show_and_require_pass(
        reports.reconcile_baseline(
            warehouse, results, expected_df, args.output, only=args.baseline
        )
    )


def _reanalyse(spark: SparkSession, args: Namespace) -> None:
    """Regenerate a warehouse's checks, analyses, findings and reconciliation."""
    warehouse = Warehouse.open(spark, args.warehouse)
    expected_df = _load_baseline_figures(spark, args)
    _show(
        reanalyse(
            warehouse, expected_df, args.output, args.baseline, not args.keep_going
        )
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a folder of custom Spark SQL files against a warehouse and write each result as CSV."""
    _show(
        run_sql_files(
            Warehouse.open(spark, args.warehouse), args.statements, args.output
        )
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the five star schema tables as CSV and verify that they round-trip unchanged."""
    _show(export_star_schema(Warehouse.open(spark, args.warehouse), args.output))


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard's cards and charts from an export, and compare with the warehouse."""
    comparison_df = refresh_dashboard(
        Warehouse.open(spark, args.warehouse), args.export, args.output
    )
    _show(comparison_df)
    if not comparison_df.filter(col("status") != PASS).isEmpty():
        raise TillbookError("the export and the warehouse give different measures")


def _measures(spark: SparkSession, args: Namespace) -> None:
    """Show the dashboard's seven measures, filtered by date range and country."""
    warehouse = Warehouse.open(spark, args.warehouse)
    tables = (warehouse.fact, warehouse.dates, warehouse.locations)
    _write_or_show(
        dashboard.measures(*tables, args.since, args.until, args.country, args.by),
        args.to,
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge new lines into a warehouse. An in-place refresh writes only the changes."""
    warehouse = Warehouse.open(spark, args.warehouse)
    lines_df = read_lines(spark, args.lines)
    _show(refresh_warehouse(warehouse, lines_df, args.output, args.monthly))


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Write a repaired copy of a corrupted warehouse, using its own staging table."""
    _show_and_require_pass(
        repair_warehouse(Warehouse.open(spark, args.warehouse), args.output).validation
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from a stream of Parquet files of raw lines."""
    lines_df = read_line_stream(spark, args.arrivals, args.files_per_batch)
    if args.table in _STREAMS:
        query = _STREAMS[args.table](lines_df, args.output, args.every)
    elif args.warehouse:
        known_customers_df = Warehouse.open(spark, args.warehouse).customers
        query = totals.start_customer_totals(
            lines_df, known_customers_df, args.output, args.every
        )
    else:
        raise TillbookError(
            "customer-totals needs --warehouse to tell which customers are new"
        )
    query.awaitTermination()


def _learn(spark: SparkSession, args: Namespace) -> None:
    """Train a model on a warehouse, save it with all its results, and show the first rows."""
    _show(_MODELS[args.model](Warehouse.open(spark, args.warehouse), args.output))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and show the first rows, or write the full result with --to."""
    _write_or_show(QUERIES[args.name](spark, args.data), args.to)


def _obsolete(spark: SparkSession, args: Namespace) -> None:
    """List the versions in an output folder that the current version no longer depends on."""
    for path in list_obsolete_versions(spark, args.output):
        print(path)


_STREAMS = {
    "staging": staging.start,
    "daily-revenue": totals.start_daily_revenue,
    "sheet-quality": quality.start,
}
_MODELS = {
    "segments": lambda warehouse, output: learn_segments(warehouse.fact, output),
    "forecast": lambda warehouse, output: forecast_revenue(
        warehouse.fact, warehouse.locations, output
    ),
    "repeat-purchase": lambda warehouse, output: learn_repeat_purchases(
        warehouse.fact, output
    ),
    "categories": lambda warehouse, output: learn_categories(
        warehouse.fact, warehouse.products, output
    ),
}

_ARGUMENTS = {
    "sheets": {
        "help": "a folder of CSV files, .xlsx workbooks, or a Parquet table of files"
    },
    "delivery": {"help": "a folder of .csv and .xlsx files"},
    "lines": {"help": "a Parquet table of raw lines, or the output of ingest"},
    "warehouse": {
        "help": "the output of build, publish or refresh, or a folder of stored tables"
    },
    "build": {"help": "the output folder of a build"},
    "export": {"help": "the output folder of an export or build"},
    "statements": {"help": "a folder of .sql files with one query each"},
    "arrivals": {"help": "the folder in which files arrive"},
    "figures": {"help": "expected figures, as Parquet or .json"},
    "data": {"help": "a folder of Parquet tables, or the output of a build"},
    "output": {"help": "the folder in which a new version is committed"},
    "table": {"choices": [*_STREAMS, "customer-totals"]},
    "model": {"choices": list(_MODELS)},
    "name": {"choices": list(QUERIES), "metavar": "name", "help": ", ".join(QUERIES)},
    "--figures": {
        "help": "expected figures, as Parquet or .json; without them none are checked"
    },
    "--baseline": {
        "default": reports.RELEASE_BASELINE,
        "help": "which set of figures to use",
    },
    "--fingerprint": {
        "type": int,
        "help": "refuse raw lines that have any other fingerprint",
    },
    "--keep-going": {
        "action": "store_true",
        "help": "write all reports despite failed checks",
    },
    "--every": {"help": "keep running, with a batch every '5 minutes', say"},
    "--warehouse": {
        "help": "for customer-totals: the warehouse that lists known customers"
    },
    "--files-per-batch": {
        "type": int,
        "help": "work off a backlog so many files at a time",
    },
    "--monthly": {
        "action": "store_true",
        "help": "from now on, keep a table of monthly totals",
    },
    "--since": {
        "type": datetime.date.fromisoformat,
        "help": "the first day, as yyyy-mm-dd",
    },
    "--until": {
        "type": datetime.date.fromisoformat,
        "help": "the last day, as yyyy-mm-dd",
    },
    "--country": {
        "action": "append",
        "default": [],
        "help": "a country to include; repeatable",
    },
    "--by": {
        "action": "append",
        "default": [],
        "choices": ["date", "month_start", "country"],
    },
    "--to": {"help": "a new folder for the whole result, as Parquet"},
}

_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], str]] = {
    "ingest": (_ingest, "sheets output"),
    "load": (_load, "delivery output"),
    "fingerprint": (_fingerprint, "lines --fingerprint"),
    "profile": (_profile, "lines output"),
    "clean": (_clean, "lines output"),
    "publish": (_publish, "lines output"),
    "build": (_build, "lines output --figures --baseline --fingerprint"),
    "verify": (_verify, "lines build"),
    "validate": (_validate, "warehouse output"),
    "freeze": (_freeze, "warehouse --baseline"),
    "reconcile": (_reconcile, "warehouse figures output --baseline"),
    "reanalyse": (_reanalyse, "warehouse output --figures --baseline --keep-going"),
    "sql": (_sql, "warehouse statements output"),
    "export": (_export, "warehouse output"),
    "dashboard": (_dashboard, "warehouse export output"),
    "measures": (_measures, "warehouse --since --until --country --by --to"),
    "refresh": (_refresh, "warehouse lines output --monthly"),
    "repair": (_repair, "warehouse output"),
    "stream": (_stream, "table arrivals output --every --files-per-batch --warehouse"),
    "learn": (_learn, "model warehouse output"),
    "query": (_query, "name data --to"),
    "obsolete": (_obsolete, "output"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _require_separate_output(spark: SparkSession, args: Namespace) -> None:
    """Reject an output folder that is also an input, as the new version would shadow that input.

    Only ``refresh`` may write to its own warehouse folder.
    """
    if "output" not in args:
        return
    input_args = ["lines", "export", *([] if args.run is _refresh else ["warehouse"])]
    for name in input_args:
        path = getattr(args, name, None)
        if path and Folder(spark, path).is_same_as(Folder(spark, args.output)):
            raise TillbookError(
                f"the output must not be the {name} folder, which it would replace"
            )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job in the active SparkSession, or in a new one, and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        _require_separate_output(spark, args)
        args.run(spark, args)
    except (TillbookError, AnalysisException) as error:
        print(f"tillbook: {error}", file=sys.stderr)
        return 1
    return 0
