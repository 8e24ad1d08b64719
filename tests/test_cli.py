"""Tests for the CLI, run on the shared test SparkSession."""

import pytest

from martwright import cli
from martwright.queries.index import all_queries
from tests.samples import values


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command and returns its exit code and stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args: object) -> tuple[int, str]:
        return cli.main([str(arg) for arg in args]), capsys.readouterr().out

    return run_command


def test_refresh_fails_on_quality_errors_but_publishes_with_soft_gate(
    run, shop_tables, tmp_path
):
    exit_code, stdout = run("refresh", shop_tables, tmp_path)
    assert exit_code == 1 and "stopped in data_quality" in stdout
    assert "star/fact_sales" not in run("show", tmp_path)[1]

    exit_code, stdout = run(
        "refresh", shop_tables, tmp_path, "--soft-gate", "--skip-health-checks"
    )
    assert (
        exit_code == 0 and "factsales_rows: 5" in stdout and "NOT_CONFIGURED" in stdout
    )
    assert "AC-2" in run("show", tmp_path, "star/dim_customer")[1]
    assert "|validation|" in run("run", "failed_run_stages", tmp_path)[1]

    statement = (
        "SELECT sum(line_total) FROM star_fact_sales JOIN star_dim_date USING (date_key) "
        "WHERE month_name = 'July'"
    )
    assert "1050.0000" in run("sql", tmp_path, statement)[1]


def test_query_parameters_are_exposed_as_cli_options(spark, run, shop_tables, tmp_path):
    options = ("--colors", "silver", "red", "--last-day", "2024-12-31", "--count", "1")
    run(
        "run",
        "olap_dice_top_accounts",
        shop_tables,
        *options,
        "--output",
        tmp_path / "result",
    )
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert values(result_df, "product_name", "total_sales") == [('Stove, "XL"', 40.0)]


def test_ingest_accepts_only_known_sources(run, tmp_path):
    (tmp_path / "accounts.tsv").write_text("1\n2\n")
    exit_code, stdout = run(
        "ingest", tmp_path / "mart", f"customer={tmp_path}/accounts.tsv"
    )
    assert exit_code == 0 and "staged_rows" in stdout
    with pytest.raises(SystemExit):
        run("ingest", tmp_path / "mart", f"shipment={tmp_path}/accounts.tsv")


def test_help_lists_every_query(run, capsys):
    with pytest.raises(SystemExit):
        run("run", "--help")
    assert set(capsys.readouterr().out.split()) >= all_queries().keys()
