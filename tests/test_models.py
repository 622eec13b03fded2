"""Tests for model accuracy on held-out data, model invariants and data leakage."""

from datetime import datetime

import numpy as np
import pytest

from tests.hostile import generate_edge_case_tables
from tests.support import Tills, assert_same_rows, run_sql, values, write_sources
from tillbook import models

STORE_DAYS_SQL = """
    SELECT l.country, config_name AS store, (l.create_date - INTERVAL 5 HOUR)::DATE AS day,
           sum(coalesce(price_subtotal, 0)) AS sales
    FROM pos_order_line l JOIN pos_order o ON o.id = order_id JOIN pos_session s ON s.id = session_id
    WHERE store IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""


def write_sources_before(directory, timestamp: str) -> str:
    """Write the edge-case tables in reverse row order, keeping only POS order lines dated before ``timestamp``."""
    tables = {name: rows[::-1] for name, rows in generate_edge_case_tables().items()}
    cutoff = datetime.fromisoformat(timestamp)
    tables["pos_order_line"] = [
        line
        for line in tables["pos_order_line"]
        if (line["create_date"] or cutoff) < cutoff
    ]
    return write_sources(directory, **tables)


@pytest.mark.parametrize(
    ("dataset", "limit"), [("sample_dir", 1.1), ("large_dir", 0.95)]
)
def test_forecast_rmse_relative_to_prior_month_mean(request, spark, dataset, limit):
    forecast_pdf = models.store_sales_forecast(
        spark, request.getfixturevalue(dataset)
    ).toPandas()
    errors = forecast_pdf[["forecast", "baseline"]].sub(
        forecast_pdf["actual"].astype(float), axis=0
    )
    rmse_by_country = (errors**2).groupby(forecast_pdf["country"]).mean() ** 0.5
    assert (rmse_by_country["forecast"] / rmse_by_country["baseline"]).mean() <= limit


def test_forecast_covers_full_month_without_data_leakage(spark, tmp_path, hostile_dir):
    forecast = models.store_sales_forecast(spark, hostile_dir).toArrow()
    expected = run_sql(
        hostile_dir,
        f"""WITH days AS ({STORE_DAYS_SQL})
            SELECT country, store, day AS business_date, coalesce(sales, 0) AS actual, baseline
            FROM (SELECT country, store, sum(sales) / 31 AS baseline, DATE '2025-06-01' + unnest(range(30))::INT AS day
                  FROM days WHERE date_trunc('month', days.day) = '2025-05-01' GROUP BY country, store)
            LEFT JOIN days USING (country, store, day)""",
    )
    assert_same_rows(forecast.drop_columns("forecast"), expected)
    assert np.isfinite(forecast["forecast"]).all() and np.min(forecast["forecast"]) >= 0
    pre_cutoff_df = models.store_sales_forecast(
        spark, write_sources_before(tmp_path, "2025-06-01 05:00")
    )
    assert_same_rows(pre_cutoff_df.drop("actual"), forecast.drop_columns("actual"))


@pytest.mark.parametrize(
    ("dataset", "limit"), [("sample_dir", 1.05), ("large_dir", 0.9)]
)
def test_projection_error_relative_to_pro_rata(request, spark, dataset, limit):
    projection_pdf = models.month_end_projection(
        spark, request.getfixturevalue(dataset)
    ).toPandas()
    errors = projection_pdf[["projection", "pro_rata"]].sub(
        projection_pdf["actual"].astype(float), axis=0
    )
    abs_error_by_country = errors.abs().groupby(projection_pdf["country"]).sum()
    assert (
        abs_error_by_country["projection"] / abs_error_by_country["pro_rata"]
    ).mean() <= limit


def test_projection_ignores_days_after_the_fifteenth(spark, tmp_path, hostile_dir):
    projection_df = models.month_end_projection(spark, hostile_dir)
    expected = run_sql(
        hostile_dir,
        f"""SELECT *, mtd_sales * day(last_day(month)) / 15 AS pro_rata
            FROM (SELECT country, store, date_trunc('month', day)::DATE AS month,
                         sum(sales) FILTER (day(day) <= 15) AS mtd_sales, sum(sales) AS actual
                  FROM ({STORE_DAYS_SQL}) WHERE year(day) = 2025 GROUP BY ALL)
            WHERE mtd_sales IS NOT NULL""",
    )
    assert_same_rows(projection_df.drop("projection"), expected)
    pre_cutoff_df = models.month_end_projection(
        spark, write_sources_before(tmp_path, "2025-03-16 05:00")
    )
    assert_same_rows(
        pre_cutoff_df.drop("actual"),
        projection_df.where("month <= DATE '2025-03-01'").drop("actual"),
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "hostile_dir"])
def test_baseline_matches_store_and_day_marginal_totals(request, spark, dataset):
    baseline_pdf = models.store_day_baseline(
        spark, request.getfixturevalue(dataset)
    ).toPandas()
    for dimension in ("store", "business_date"):
        totals = baseline_pdf.groupby(["country", dimension])[
            ["orders", "expected"]
        ].sum()
        np.testing.assert_allclose(totals["expected"], totals["orders"], rtol=1e-9)


def test_new_store_does_not_distort_baseline(spark, tmp_path):
    pos_data = Tills("SV")
    for store, day, order_count in [
        ("A", 1, 3),
        ("B", 1, 1),
        ("A", 2, 3),
        ("B", 2, 5),
        ("C", 2, 20),
    ]:
        for _ in range(order_count):
            pos_data.sell(1, store=store, at=f"2025-03-0{day} 12:00")
    baseline_df = models.store_day_baseline(
        spark, write_sources(tmp_path, **pos_data.tables())
    )
    fitted_orders = [
        row[-1] for row in values(baseline_df, "store", "business_date", "expected")
    ]
    assert fitted_orders == pytest.approx([2, 4, 2, 4, 20])


def test_baseline_raises_when_not_converged(spark, hostile_dir):
    with pytest.raises(ArithmeticError, match="2 sweeps"):
        models.store_day_baseline(spark, hostile_dir, max_sweeps=2)


def test_baseline_converges_quickly_on_sparse_data(spark, data_dir):
    """Without acceleration, this dataset needs over 400 iterations to converge."""
    baseline_pdf = models.store_day_baseline(
        spark, str(data_dir / "sf0.001"), max_sweeps=120
    ).toPandas()
    totals = baseline_pdf.groupby(["country", "store"])[["orders", "expected"]].sum()
    np.testing.assert_allclose(totals["expected"], totals["orders"], rtol=1e-9)


def test_segmentation_raises_when_kmeans_attempts_are_exhausted(
    spark, hostile_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillbook.models.stores.MAX_KMEANS_TRIES", 0)
    with pytest.raises(ArithmeticError, match="ask for fewer"):
        models.store_segments(spark, hostile_dir, tmp_path)


@pytest.mark.parametrize(
    ("dataset", "limit"), [("hostile_dir", 0.85), ("large_dir", 0.5)]
)
def test_segmentation_converges_with_low_inertia(
    request, spark, tmp_path, dataset, limit
):
    segments_pdf = models.store_segments(
        spark, request.getfixturevalue(dataset), tmp_path
    ).toPandas()
    profiles = np.stack(segments_pdf["profile"])
    labels = segments_pdf["segment"].to_numpy()
    centroids = np.stack(
        [profiles[labels == segment_id].mean(axis=0) for segment_id in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    np.testing.assert_allclose(profiles.sum(axis=1), 1)
    np.testing.assert_allclose(
        segments_pdf["distance"], distances.min(axis=1), atol=1e-9
    )
    assert (segments_pdf["distance"] ** 2).sum() <= limit * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    saved_centroids = values(
        spark.read.parquet(f"{tmp_path}/store_segment_centres"), "segment", "centre"
    )
    np.testing.assert_allclose(
        [centroid for _, centroid in saved_centroids], centroids, atol=1e-12
    )


def test_segments_do_not_depend_on_row_order(spark, tmp_path, hostile_dir):
    reordered_dir = write_sources_before(tmp_path, "2030-01-01")
    assert_same_rows(
        models.store_segments(spark, reordered_dir),
        models.store_segments(spark, hostile_dir),
    )


def test_segment_count_is_capped_by_distinct_profiles(spark, tmp_path):
    pos_data = (
        Tills("SV").sell(1).sell(1, store="B").sell(1, store="C", at="2025-03-17 12:00")
    )
    segments_df = models.store_segments(
        spark, write_sources(tmp_path, **pos_data.tables())
    )
    (_, segment_a), (_, segment_b), (_, segment_c) = values(
        segments_df, "store", "segment"
    )
    assert segment_a == segment_b and {segment_a, segment_c} == {0, 1}


def test_classifier_balanced_accuracy_on_held_out_products(spark, large_dir):
    predictions_pdf = models.non_merchandise_classifier(spark, large_dir).toPandas()
    test_pdf = predictions_pdf[predictions_pdf["fold"] == "test"]
    assert (test_pdf["predicted"] == test_pdf["label"]).groupby(
        test_pdf["label"]
    ).mean().mean() >= 0.8
    assert predictions_pdf["probability"].between(0, 1).all()


def test_classifier_does_not_leak_held_out_labels(spark, tmp_path, hostile_dir):
    tables = generate_edge_case_tables()
    for product in tables["product_product"]:
        if product["id"] % 5 == 0:
            product["categ_name"] = "Cupones"
    relabelled_df = models.non_merchandise_classifier(
        spark, write_sources(tmp_path, **tables)
    )
    original_df = models.non_merchandise_classifier(spark, hostile_dir)
    assert values(relabelled_df, "product_id", "probability") == values(
        original_df, "product_id", "probability"
    )


def test_classifier_handles_single_class_training_data(spark, tmp_path):
    source = write_sources(
        tmp_path, product_product=[{"id": 1, "categ_name": "Blusas"}, {"id": 2}]
    )
    predictions_df = models.non_merchandise_classifier(spark, source)
    assert values(predictions_df, "fold", "line_count", "predicted") == [
        ("score", 0, False),
        ("train", 0, False),
    ]


@pytest.mark.parametrize("job", models.__all__)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert getattr(models, job)(spark, empty_dir).isEmpty()
