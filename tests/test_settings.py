"""Tests for reports defined in TOML settings files."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    Tills,
    assert_same_rows,
    make_rate_feed_row,
    settings,
    values,
    write_sources,
)
from tillbook.plans import catalog
from tillbook.plans.settings import SettingsError, load_settings, parse_settings
from tillbook.reports import report_from_settings
from tillbook.reports.mail import render_mails
from tillbook.reports.rows import report_rows, get_run_rates
from tillbook.sources.tables import Sources

MX_OVERRIDE_TOML = '[[report]]\nextends = "report_mx"\n'


def test_bundled_example_is_valid():
    assert [spec.name for spec in load_settings()] == [
        "report_sv_invoiced",
        "report_pa_documents",
    ]


def test_extends_overrides_only_specified_keys():
    overrides = 'tills.products.needs_category = false\nrate = {source = "fixed", per_usd = 19.1}'
    (spec,) = parse_settings(MX_OVERRIDE_TOML + overrides)
    assert not spec.tills.products.needs_category
    assert (
        spec.tills.products.non_merchandise == catalog.MX.tills.products.non_merchandise
    )
    assert spec.rate.per_usd == Decimal("19.1")


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("[[report]", "not valid TOML"),
        ("", r"expected one or more \[\[report\]\]"),
        ('[[report]]\nname = "x"', "lacks country, country_name, currency, model"),
        ('[[report]]\nextends = "report_xx"', r"report\[0\].extends must be one of"),
        (MX_OVERRIDE_TOML + "colour = 1", "unknown keys: colour"),
        (
            MX_OVERRIDE_TOML + 'tills.clock = "wall"',
            "tills.clock must be one of line, order",
        ),
        (MX_OVERRIDE_TOML + 'tills.states = "paid"', "tills.states must be a list"),
        (MX_OVERRIDE_TOML + "cutoff_hour = true", "cutoff_hour must be of type int"),
        (MX_OVERRIDE_TOML + 'name = "../elsewhere"', "name may hold only"),
        (MX_OVERRIDE_TOML + 'rate.source = "fixed"', "needs rate.per_usd"),
        (MX_OVERRIDE_TOML + 'model = "ledger_documents"', "needs ledger.accounts"),
        (MX_OVERRIDE_TOML + 'layout = "year_over_year"', "needs growth"),
        (
            MX_OVERRIDE_TOML + 'rate.source = "table"',
            "rate.source table converts only GTQ",
        ),
        (MX_OVERRIDE_TOML + 'currency = "GTQ"', "currency must be MXN"),
        (
            MX_OVERRIDE_TOML + 'country = "CO"',
            "must also give country_name and currency",
        ),
        ('[[report]]\nextends = "report_pe"\ncountry = "EC"', "country must be PE"),
        (
            '[[report]]\nextends = "report_bo"\ncountry = "CO"\ncountry_name = "C"\ncurrency = "COP"',
            "rate.per_usd",
        ),
        (MX_OVERRIDE_TOML * 2, "names must differ"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(text, message):
    with pytest.raises(SettingsError, match=message):
        parse_settings(text)


def test_new_country_can_be_added_through_settings_alone(spark, tmp_path):
    settings_path = tmp_path / "colombia.toml"
    settings_path.write_text("""
        [[report]]
        name = "report_co"
        country = "CO"
        country_name = "Colombia"
        currency = "COP"
        model = "till_stores"
        cutoff_hour = 3
        growth = "standard"
        layout = "year_over_year"
        tills.states = ["paid"]
        """)
    pos = Tills("CO").sell(8000, at="2025-03-15 03:00", state="paid").sell(1)
    pos.sell(4000, at="2024-03-15 12:00", state="paid")
    source_dir = write_sources(
        tmp_path / "in",
        fx_rate=[make_rate_feed_row("2025-03-16", '{"rates": {"COP": 4000}}')],
        **pos.tables(),
    )
    df = report_from_settings(spark, source_dir, settings_file=settings_path).where(
        "row_kind = 'store'"
    )
    assert values(
        df, "report", "period", "sales_usd", "sales_usd_ly", "sales_growth"
    ) == [
        ("report_co", "day", 2, 1, 100),
        ("report_co", "mtd", 2, 1, 100),
    ]


@pytest.mark.parametrize(
    "report", ["report_hn", "report_bo", "report_bo_mapped", "report_pe", "report_ve"]
)
def test_ticket_reports_support_year_over_year_layout(spark, hostile_dir, report):
    sources = Sources(spark, hostile_dir)
    run_dates = [date(2025, 3, 16)]
    spec = replace(
        catalog.REPORTS[report],
        layout="year_over_year",
        growth="standard",
        total_growth="sums",
    )
    (mail,) = render_mails(
        report_rows(sources, spec, run_dates),
        get_run_rates(sources, spec, run_dates),
        spec,
    ).collect()
    assert mail.status == "ok" and mail.html.count("<table") == 6


def test_reports_with_different_cutoffs_and_timestamp_sources_are_extracted_together(
    spark, tmp_path, hostile_dir
):
    settings_path = tmp_path / "two.toml"
    settings_path.write_text(
        f'{MX_OVERRIDE_TOML}cutoff_hour = 0\n[[report]]\nextends = "report_sv"\ntills.clock = "order"'
    )
    direct_read_df = report_from_settings(
        spark, hostile_dir, settings_file=settings_path
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert_same_rows(
            report_from_settings(spark, hostile_dir, settings_file=settings_path),
            direct_read_df,
        )
