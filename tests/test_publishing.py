"""Tests for the outbox, report emails, scheduled runs and the CLI."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    Tills,
    list_data_files,
    get_delivery_file,
    make_ledger_document,
    make_rate_feed_row,
    parse_html_tables,
    values,
    write_sources,
)
from tillbook import cli, reports
from tillbook.plans.catalog import REPORTS
from tillbook.sources.schemas import SchemaError


def read_email(output: Path, report: str, run_date: str = "2025-03-16") -> str:
    (file,) = (output / "mail" / f"report={report}" / f"run_date={run_date}").glob(
        "part-*"
    )
    return file.read_text(encoding="utf-8")


def test_renders_ticket_report_email(spark, tmp_path):
    pos_data = (
        Tills("MX")
        .sell("1234.5", 2, store='Ñu & "Co" <1>')
        .sell(100, at="2025-03-02 12:00")
    )
    source = write_sources(
        tmp_path / "in",
        fx_rate=[make_rate_feed_row("2025-03-16", '{"rates": {"MXN": 20}}')],
        **pos_data.tables(),
    )
    reports.report_mx(spark, source, tmp_path / "out")

    html = read_email(tmp_path / "out", "report_mx")
    header = ["#", "Store", "Día 2025 (MXN)", "Día 2025 (USD)", "Unid 2025", "Trx 2025"]
    header += ["Ticketpr 2025 (MXN)", "Ticketpr 2025 (USD)"]
    metrics = ["1,234.50", "61.73", "2", "1", "1,235", "62"]
    assert list(parse_html_tables(html).items()) == [
        (
            "INFORME FECHA A FECHA 15 DE MARZO",
            [header, ["1", 'Ñu & "Co" <1>', *metrics], ["", "Total", *metrics]],
        ),
        (
            "INFORME ACUMULADO DEL 1 AL 15 DE MARZO",
            [
                header,
                ["1", "A", "100.00", "5.00", "1", "1", "100", "5"],
                ["2", 'Ñu & "Co" <1>', *metrics],
                ["", "Total", "1,334.50", "66.73", "3", "2", "667", "33"],
            ],
        ),
    ]
    assert "<1>" not in html and "Sin tasa" not in html


def test_renders_yoy_email_without_fx_rate_or_channel_sales(spark, tmp_path):
    source = write_sources(
        tmp_path / "in",
        ledger_document=[
            make_ledger_document(
                "CR", 1, [("41209501", "T1", "2.5", 1000)], day="2024-12-31"
            )
        ],
        business_units=[{"country": "CR", "col0": "T1", "col1": "Plaza"}],
    )
    reports.report_cr(spark, source, tmp_path / "out", date(2025, 1, 1))

    html = read_email(tmp_path / "out", "report_cr", "2025-01-01")
    tables = parse_html_tables(html)
    assert [title.removesuffix(" 31 DE DICIEMBRE") for title in tables] == [
        "INFORME FECHA A FECHA",
        "CANAL MODERNO FECHA A FECHA",
        "TOTAL FECHA A FECHA",
        "INFORME ACUMULADO DEL 1 AL",
        "CANAL MODERNO ACUMULADO",
        "TOTAL ACUMULADO",
    ]
    (header, store, subtotal), (_, channel), (_, total), *_ = tables.values()
    assert header[2:6] == ["Dia 2023 (CRC)", "Unid 2023", "Dia 2024 (CRC)", "Unid 2024"]
    assert store == [
        "1",
        "Plaza",
        "0.00",
        "0",
        "1,000.00",
        "2.5",
        "",
        "",
        "100.00%",
        "100.00%",
    ]
    assert (
        subtotal
        == total
        == ["", "Total", "0.00", "0", "1,000.00", "2", "", "", "", "200.00%"]
    )
    assert channel[:6] == ["", "Total", "0.00", "0", "0.00", "0"]
    assert "Sin tasa de cambio" in html
    assert values(spark.read.parquet(f"{tmp_path}/out/outcomes"), "status") == [
        ("no_rate",)
    ]


def test_empty_rerun_writes_error_notice_and_preserves_other_partitions(
    spark, tmp_path, empty_dir
):
    output = tmp_path / "out"
    source = write_sources(
        tmp_path / "in", **Tills("SV").sell(10).sell(20, at="2025-03-16 12:00").tables()
    )
    for day in (16, 17):
        reports.report_sv(spark, source, output, date(2025, 3, day))
    other_date_files = {
        file for file in list_data_files(output) if "2025-03-17" in str(file)
    }
    assert len(parse_html_tables(read_email(output, "report_sv"))) == 2

    assert reports.report_sv(spark, empty_dir, output).isEmpty()
    notice = read_email(output, "report_sv")
    assert (
        "Error en el Informe de Ventas El Salvador" in notice and "<table" not in notice
    )
    assert len(other_date_files) == 3 and other_date_files <= list_data_files(output)


def test_failed_report_does_not_block_others_and_is_retried_on_next_run(
    spark, tmp_path
):
    run_dates = [date(2025, 3, 17)]
    output = tmp_path / "out"
    source = write_sources(tmp_path / "in")
    pq.write_table(
        pa.table({"number": ["F1-1"]}), f"{source}/flat_invoice.parquet/part-0.parquet"
    )
    with pytest.raises(ExceptionGroup) as exc_info:
        reports.scheduled_run(spark, source, output, run_dates)
    assert exc_info.group_contains(SchemaError)
    assert "flat_invoice.store_name is missing" in get_delivery_file(
        output, "2025-03-17", "daily", "PE", "failures"
    )

    statuses = {
        (row.cadence, row.country): row.status
        for row in spark.read.parquet(f"{output}/run_log").collect()
    }
    assert statuses["daily", "PE"] == "failed"
    assert statuses["daily", "CR"] == statuses["daily", "SV"] == "empty"
    assert statuses["monday", "CR"] == statuses["daily", "VE"] == "no_rate"
    assert (
        len(parse_html_tables(get_delivery_file(output, "2025-03-17", "monday", "CR")))
        == 6
    )
    assert "No hay ventas" in get_delivery_file(output, "2025-03-17", "daily", "CR")

    completed_files = {
        file
        for file in list_data_files(output)
        if file.parts[0] != "run_log" and "country=PE" not in file.parts
    }
    write_sources(tmp_path / "in", flat_invoice=[])
    run_log_df = reports.scheduled_run(spark, source, output, run_dates)
    assert values(run_log_df.where("country = 'PE'"), "status") == [("no_rate",)]
    assert run_log_df.count() == len(
        list_data_files(output / "deliveries")
    ) == 12 and completed_files <= list_data_files(output)


def test_cli_runs_job(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda cores, overrides: spark)
    source = write_sources(
        tmp_path / "in", **Tills("SV").sell(10, at="2025-01-05 12:00").tables()
    )
    path_args = ["--source", source, "--output", str(tmp_path / "out")]
    cli.main(["report_sv", *path_args, "--run-date", "2025-01-06"])
    assert "10.00" in capsys.readouterr().out
    assert "5 DE ENERO" in read_email(tmp_path / "out", "report_sv", "2025-01-06")

    cli.main(["top_products", *path_args, "--top", "1", "--show", "0"])
    assert values(
        spark.read.parquet(f"{tmp_path}/out/top_products"), "store", "sales"
    ) == [("A", 10)]


def test_cli_has_no_default_dates(capsys):
    command = ["scheduled_run", "--source", "in", "--output", "out"]
    args = cli.build_parser().parse_args(
        [*command, "--run-dates", "2025-03-01", "2025-03-02"]
    )
    assert args.run_dates == [date(2025, 3, 1), date(2025, 3, 2)]
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(command)
    assert "--run-dates" in capsys.readouterr().err

    refresh_command = [
        "refresh_reports",
        *command[1:],
        "--first",
        "2025-03-01",
        "--last",
        "2025-03-16",
    ]
    assert cli.build_parser().parse_args(refresh_command).cutoff is None
    assert cli.build_parser().parse_args(
        [*refresh_command, "--cutoff", "2025-03-15T20:00"]
    ).cutoff == datetime(2025, 3, 15, 20)
