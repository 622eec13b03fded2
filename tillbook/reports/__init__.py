"""Jobs that compute, render, publish, schedule and backfill the store reports."""

from tillbook.reports.archive import late_row_restatement, report_archive_rerun
from tillbook.reports.audit import audit_deliveries
from tillbook.reports.backfill import (
    backfill_month_close,
    backfill_reports,
    backfill_ticket_reports,
    backfill_yoy_reports,
)
from tillbook.reports.countries import (
    report_bo,
    report_bo_mapped,
    report_cr,
    report_gt,
    report_gt_all_units,
    report_gt_invoiced_lines,
    report_hn,
    report_hn_all_units,
    report_mx,
    report_mx_all_units,
    report_pa,
    report_pe,
    report_sv,
    report_ve,
)
from tillbook.reports.coverage import (
    literal_window_gap,
    report_completeness,
    run_calendar,
)
from tillbook.reports.legacy import legacy_figures_comparison
from tillbook.reports.presentation import (
    report_display_table,
    report_documents,
    report_totals,
    result_csv_export,
)
from tillbook.reports.refresh import refresh_reports, stale_report_refresh
from tillbook.reports.runs import (
    report_from_settings,
    report_mail_layouts,
    scheduled_run,
)

__all__ = [
    "audit_deliveries",
    "backfill_month_close",
    "backfill_reports",
    "backfill_ticket_reports",
    "backfill_yoy_reports",
    "late_row_restatement",
    "legacy_figures_comparison",
    "literal_window_gap",
    "refresh_reports",
    "report_archive_rerun",
    "report_bo",
    "report_bo_mapped",
    "report_completeness",
    "report_cr",
    "report_display_table",
    "report_documents",
    "report_from_settings",
    "report_gt",
    "report_gt_all_units",
    "report_gt_invoiced_lines",
    "report_hn",
    "report_hn_all_units",
    "report_mail_layouts",
    "report_mx",
    "report_mx_all_units",
    "report_pa",
    "report_pe",
    "report_sv",
    "report_totals",
    "report_ve",
    "result_csv_export",
    "run_calendar",
    "scheduled_run",
    "stale_report_refresh",
]
