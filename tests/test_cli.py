"""End-to-end CLI tests, from sheet ingestion to reporting."""

import csv
import json

import pytest

from tests import shop
from tests.support import make_raw_line, add_row_numbers, rows, write_table
from tillbook.cli import main
from tillbook.schema import RAW_TO_STANDARD_COLUMN, HEADER_TO_COLUMN
from tillbook.sources.lines import RAW_DDL, read_lines
from tillbook.streaming import quality


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command, assert its exit status and return stdout (stderr if non-zero)."""

    def run_command(*args, status=0):
        assert main(list(map(str, args))) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def parse_json_lines(text):
    return [json.loads(line) for line in text.splitlines()]


@pytest.fixture
def published(warehouse):
    return warehouse.version.parent.path


def test_ingested_sheets_produce_verified_build_matching_baseline(
    run, published, tmp_path
):
    with open(tmp_path / "week 1.csv", "w", newline="") as csv_file:
        records = (
            [raw_line[name] for name in RAW_TO_STANDARD_COLUMN]
            for raw_line in shop.LINES
        )
        csv.writer(csv_file).writerows([HEADER_TO_COLUMN, *records])
    raw_dir = tmp_path / "raw"
    baseline_path = tmp_path / "figures.json"
    build_dir = tmp_path / "built"
    baseline_path.write_text(run("freeze", published))

    run("ingest", tmp_path, raw_dir)
    fingerprint = json.loads(run("fingerprint", raw_dir))["fingerprint"]
    stdout = run(
        "build",
        raw_dir,
        build_dir,
        "--figures",
        baseline_path,
        "--fingerprint",
        fingerprint,
    )
    assert json.loads(stdout)["baseline_checks"] == 21
    assert {
        check["status"] for check in parse_json_lines(run("verify", raw_dir, build_dir))
    } == {"PASS"}
    assert (
        len(
            parse_json_lines(
                run("dashboard", build_dir, build_dir, tmp_path / "dashboard")
            )
        )
        == 7
    )


@pytest.mark.parametrize(
    ("job", "lines_after_a_mixed_delivery"), [("ingest", 1), ("load", 2)]
)
def test_rejected_files_fail_the_load(
    spark, run, tmp_path, output, job, lines_after_a_mixed_delivery
):
    def load_and_count(name, *contents, status):
        (tmp_path / name).mkdir()
        for index, content in enumerate(contents):
            (tmp_path / name / f"{index}.csv").write_text(content)
        run(job, tmp_path / name, output, status=status)
        return read_lines(spark, output).count()

    header = ",".join(HEADER_TO_COLUMN)
    row = "\n1,2,3,4,5,6,7,8"
    assert load_and_count("sound", header + row * 2, status=0) == 2
    assert load_and_count("refused", "no,header", status=1) == 2
    assert load_and_count("empty", status=1) == 2
    assert (
        load_and_count("mixed", "no,header", header + row, status=1)
        == lines_after_a_mixed_delivery
    )


def test_failed_checks_return_non_zero_exit_code(run, tmp_path):
    lines = add_row_numbers([make_raw_line(), make_raw_line(invoicedate="soon")])
    lines_path = write_table(tmp_path / "lines.parquet", RAW_DDL, lines)
    build_dir = tmp_path / "built"
    assert "was expected" in run(
        "build", lines_path, build_dir, "--fingerprint", 1, status=1
    )
    assert "stopped at model_checks" in run("build", lines_path, build_dir, status=1)
    assert "all_database_checks_pass" in run("verify", lines_path, build_dir, status=1)
    for job in ("validate", "reanalyse"):
        assert "staging_dates_are_valid" in run(
            job, build_dir, tmp_path / job, status=1
        )


def test_missing_path_or_invalid_baseline_reports_error(run, published, tmp_path):
    missing_path = tmp_path / "absent"
    output = tmp_path / "output"
    baseline_path = tmp_path / "figures.json"
    baseline_path.write_text(
        '[{"figure_id": 1, "baseline": "plan", "check_name": "orders"}]'
    )
    assert str(missing_path) in run("profile", missing_path, output, status=1)
    assert str(missing_path) in run("export", missing_path, output, status=1)
    assert "'release'" in run("reconcile", published, baseline_path, output, status=1)
    assert "orders" in run(
        "reconcile", published, baseline_path, output, "--baseline", "plan", status=1
    )


def test_pipeline_stages_run_individually(run, tmp_path):
    initial_path = write_table(
        tmp_path / "first.parquet", RAW_DDL, add_row_numbers(shop.LINES[:8])
    )
    full_path = write_table(
        tmp_path / "whole.parquet", RAW_DDL, add_row_numbers(shop.LINES)
    )
    warehouse = tmp_path / "warehouse"
    assert (
        len(parse_json_lines(run("profile", initial_path, tmp_path / "profile"))) == 30
    )
    run("clean", initial_path, tmp_path / "clean")
    run("publish", initial_path, warehouse)
    run("refresh", warehouse, full_path, warehouse, "--monthly")
    assert len(parse_json_lines(run("repair", warehouse, tmp_path / "repaired"))) == 17
    export_results = parse_json_lines(run("export", warehouse, tmp_path / "export"))
    assert (export_results[0]["table_name"], export_results[0]["exported_rows"]) == (
        "fact_sales",
        7,
    )
    assert (
        len(
            parse_json_lines(run("learn", "segments", warehouse, tmp_path / "segments"))
        )
        == 3
    )


def test_report_output_cannot_overwrite_source_warehouse(run, published):
    assert "would replace" in run("export", published, f"file:{published}/", status=1)


def test_custom_sql_reads_tables_by_name_and_rerun_makes_old_version_obsolete(
    run, published, tmp_path
):
    (tmp_path / "big_lines.sql").write_text(
        "SELECT * FROM fact_sales WHERE revenue >= 40;\n"
    )
    for _ in range(2):
        stdout = run("sql", published, tmp_path, tmp_path / "reports")
    assert parse_json_lines(stdout) == [{"report": "big_lines", "row_count": 2}]
    (obsolete_path,) = run("obsolete", tmp_path / "reports").splitlines()
    assert "/v000001-" in obsolete_path


def test_measures_are_printed_and_query_results_are_written(
    spark, run, published, tmp_path
):
    stdout = run("measures", published, "--since", "2024-01-01", "--country", shop.UK)
    assert json.loads(stdout)["total_revenue"] == 45
    run("query", "repeat_customers", published, "--to", tmp_path / "result")
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == [(1, 3, 0.333333)]


def test_stream_processes_available_files(spark, run, tmp_path, output):
    write_table(
        tmp_path / "inbox" / "first.parquet", RAW_DDL, add_row_numbers(shop.LINES)
    )
    run("stream", "sheet-quality", tmp_path / "inbox", output, "--files-per-batch", 1)
    assert rows(quality.read(spark, output)) == [("s", 12, 9, 1, 1, 0, 0, 1, 0, False)]
    assert "--warehouse" in run(
        "stream", "customer-totals", tmp_path / "inbox", output, status=1
    )
