"""Source validation, data cleaning, and impact audits of the report rules."""

from tillbook.quality.cleaning import (
    fx_snapshot_rates,
    invoice_number_gaps,
    lookup_coverage,
    store_label_variants,
    typed_ingest,
)
from tillbook.quality.rule_effects import (
    absolute_subtotal_inflation,
    branch_double_count,
    business_day_clock_comparison,
    dropped_revenue_audit,
    merchandise_rule_comparison,
)
from tillbook.quality.validation import (
    pos_line_quarantine,
    reference_integrity,
    repeated_rows_audit,
    source_validation,
)

__all__ = [
    "absolute_subtotal_inflation",
    "branch_double_count",
    "business_day_clock_comparison",
    "dropped_revenue_audit",
    "fx_snapshot_rates",
    "invoice_number_gaps",
    "lookup_coverage",
    "merchandise_rule_comparison",
    "pos_line_quarantine",
    "reference_integrity",
    "repeated_rows_audit",
    "source_validation",
    "store_label_variants",
    "typed_ingest",
]
