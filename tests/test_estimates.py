"""Tests that validate sketch-based estimates and samples against exact results."""

import math
from collections import Counter
from statistics import mean

import pytest

from tests.hostile import generate_edge_case_tables
from tests.support import assert_same_rows, run_sql, write_sources
from tillbook import analytics


@pytest.fixture(params=["large_dir", "hostile_dir", "empty_dir"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(table, key_length: int) -> dict[tuple, tuple]:
    rows = [tuple(row.values()) for row in table.to_pylist()]
    result = {row[:key_length]: row[key_length:] for row in rows}
    assert len(result) == len(rows)
    return result


def test_approx_invoice_counts_are_within_tolerance(spark, source):
    exact = run_sql(
        source,
        """SELECT CASE grouping(month, store) WHEN 0 THEN 'store_month' WHEN 1 THEN 'country_month'
                       ELSE 'country' END,
                  country, store, month, count(*), count(DISTINCT (store, name)) FILTER (name IS NOT NULL)
           FROM (SELECT l.country, s.config_name AS store, o.name,
                        date_trunc('month', l.create_date - INTERVAL 5 HOUR)::DATE AS month
                 FROM pos_order_line l JOIN pos_order o ON o.id = order_id JOIN pos_session s ON s.id = session_id)
           WHERE store IS NOT NULL AND month IS NOT NULL
           GROUP BY country, ROLLUP (month, store)""",
    )
    exact = index_by_key(exact, 4)
    estimated = index_by_key(
        analytics.approx_invoice_counts(spark, source).toArrow(), 4
    )
    assert estimated.keys() == exact.keys()
    for key, (line_count, invoice_count) in exact.items():
        assert estimated[key] == (line_count, pytest.approx(invoice_count, rel=0.03))


def test_approx_percentiles_are_within_rank_error_bound(spark, source):
    tickets = run_sql(
        source,
        """SELECT country, month, list(ticket ORDER BY ticket)
           FROM (SELECT o.id, o.country, date_trunc('month', o.create_date - INTERVAL 5 HOUR)::DATE AS month,
                        sum(coalesce(price_subtotal, 0)) AS ticket
                 FROM pos_order_line l JOIN pos_order o ON o.id = order_id
                 WHERE state = 'invoiced' AND o.create_date IS NOT NULL GROUP BY ALL)
           GROUP BY ALL""",
    )
    tickets = index_by_key(tickets, 2)
    estimated = index_by_key(
        analytics.approx_ticket_percentiles(spark, source).toArrow(), 2
    )
    assert estimated.keys() == tickets.keys()
    for key, (sorted_tickets,) in tickets.items():
        order_count, min_ticket, max_ticket, *percentiles = estimated[key]
        assert (order_count, min_ticket, max_ticket) == (
            len(sorted_tickets),
            sorted_tickets[0],
            sorted_tickets[-1],
        )
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.002) * order_count)
            max_rank = math.ceil((quantile + 0.002) * order_count)
            assert value in sorted_tickets[max(min_rank - 1, 0) : max_rank]


def test_approx_frequent_products_has_no_false_negatives(spark, source):
    counts_sql = "SELECT country, product_id, count(*) FROM pos_order_line WHERE product_id IS NOT NULL GROUP BY ALL"
    exact = index_by_key(run_sql(source, counts_sql), 2)
    country_totals = Counter()
    for (country, _), (line_count,) in exact.items():
        country_totals[country] += line_count
    estimated = index_by_key(
        analytics.approx_frequent_products(spark, source).toArrow(), 2
    )
    assert {
        key
        for key, (line_count,) in exact.items()
        if line_count >= 0.002 * country_totals[key[0]]
    } <= estimated.keys()
    for key, (estimate, total) in estimated.items():
        assert total == country_totals[key[0]]
        assert exact[key][0] >= 0.001 * total >= abs(estimate - exact[key][0])


def test_sample_is_uniform_and_covers_every_stratum(spark, source):
    strata = run_sql(
        source,
        """SELECT o.country, config_name, date_trunc('month', create_date - INTERVAL 5 HOUR)::DATE,
                  list(o.id ORDER BY o.id)
           FROM pos_order o JOIN pos_session s ON s.id = session_id
           WHERE state = 'invoiced' AND create_date IS NOT NULL AND config_name IS NOT NULL GROUP BY ALL""",
    )
    strata, sample = index_by_key(strata, 3), index_by_key(
        analytics.audit_order_sample(spark, source).toArrow(), 4
    )
    assert sample.keys() == {
        (*key, draw + 1)
        for key, (ids,) in strata.items()
        for draw in range(min(5, len(ids)))
    }
    assert len({order_id for order_id, *_ in sample.values()}) == len(sample)
    relative_ranks = []
    for key, (order_id, stratum_size, weight) in sample.items():
        (ids,) = strata[key[:3]]
        assert (stratum_size, weight) == (len(ids), len(ids) / min(5, len(ids)))
        relative_ranks.append((ids.index(order_id) + 0.5) / stratum_size)
    assert not relative_ranks or mean(relative_ranks) == pytest.approx(0.5, abs=0.02)


def test_sample_depends_on_seed_but_not_row_order(spark, tmp_path, hostile_dir):
    reversed_dir = write_sources(
        tmp_path,
        **{name: rows[::-1] for name, rows in generate_edge_case_tables().items()}
    )
    sample_df = analytics.audit_order_sample(spark, hostile_dir, draws=1)
    assert_same_rows(
        analytics.audit_order_sample(spark, reversed_dir, draws=1), sample_df
    )
    assert (
        not analytics.audit_order_sample(spark, hostile_dir, draws=1, seed=1)
        .exceptAll(sample_df)
        .isEmpty()
    )
