"""Tests for model accuracy on held-out order lines and model behaviour on small synthetic datasets."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit, when

from tallyhouse.models import queries
from tallyhouse.models.categories import predict_product_category
from tallyhouse.models.clusters import cluster_customers
from tallyhouse.models.forecast import extrapolate, forecast_monthly_revenue
from tallyhouse.models.lapse import predict_customer_lapse
from tallyhouse.models.lead_times import predict_shipping_days
from tallyhouse.models.queries import CUTOFF
from tallyhouse.models.recommendations import recommend_materials
from tallyhouse.plans.lines import clean_lines, valid_orders
from tallyhouse.schemas import MATERIALS, ORDERS
from tests.support import (
    run_sql_definition,
    delivery,
    extracts,
    material,
    order,
    table,
    values,
)


@pytest.fixture(scope="module")
def run(spark, sample_data):
    return lambda query: query(spark, str(sample_data / "sf0.01")).toArrow().to_pandas()


@pytest.fixture(scope="module")
def periods(sample_data):
    """Split the clean lines into training (before the cutoff) and holdout (on or after it) sets."""
    lines = run_sql_definition("clean_lines", sample_data / "sf0.01").to_pandas()
    return lines[lines.order_date < CUTOFF], lines[lines.order_date >= CUTOFF]


@pytest.fixture(scope="module")
def odd_lines(spark, odd_data):
    return spark.createDataFrame(run_sql_definition("clean_lines", odd_data))


def test_clusters_have_low_within_cluster_variance(run):
    clusters = run(queries.customer_clusters)
    features = np.log1p(clusters[["recency_days", "document_count", "revenue"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(clusters.cluster_id).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == clusters.cluster_id).mean() >= 0.95
    assert (
        squared_distances[clusters.index, clusters.cluster_id].sum()
        <= 0.35 * (features**2).sum().sum()
    )


@pytest.mark.parametrize("revenues", [[], [5.0], [1.0] * 500 + [1.1, 1.2, 50.0, 1e9]])
def test_up_to_k_distinct_points_get_separate_clusters(spark, revenues):
    activity = spark.range(1).select(
        lit(3).alias("recency_days"),
        lit(1).alias("document_count"),
        explode(lit(revenues).cast("array<double>")).alias("revenue"),
    )
    assignments = set(values(cluster_customers(activity), "revenue", "cluster_id"))
    assert (
        len(assignments)
        == len({cluster for _, cluster in assignments})
        == len(set(revenues))
    )


def test_forecast_beats_baseline(run, periods):
    train, holdout = (lines.dropna(subset="product_category") for lines in periods)
    forecast = run(queries.forecast_monthly_revenue)
    assert len(forecast) == 6 * train.product_category.nunique()
    assert set(forecast.month_start) == {date(2024, month, 1) for month in range(7, 13)}
    forecast_lines = holdout[holdout.product_category.isin(forecast.product_category)]
    assert forecast.actual_revenue.sum() == pytest.approx(forecast_lines.amount.sum())
    last_year = train[train.order_date >= date(2023, 7, 1)]
    assert forecast.baseline_revenue.sum() == pytest.approx(last_year.amount.sum() / 2)
    errors = (
        forecast[["forecast_revenue", "baseline_revenue"]]
        .sub(forecast.actual_revenue, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_revenue < errors.baseline_revenue


def test_extrapolation_follows_trend_and_seasonality():
    def true_revenue(month):
        return 100 * 1.01**month * (2 if month % 12 == 4 else 1)

    history = {month: true_revenue(month) for month in range(-40, 0)} | {
        -5: 1e9,
        -3000: 1.0,
    }
    assert [extrapolate(history, month) for month in range(6)] == pytest.approx(
        [true_revenue(month) for month in range(6)]
    )
    assert extrapolate({-1: 50.0, -2: 0.0}, 3) == pytest.approx(50)
    assert extrapolate({}, 0) == 0


def test_lead_time_predictions_beat_median_baseline(run, periods):
    train, holdout = periods
    predictions = run(queries.predict_shipping_days)
    assert len(predictions) == len(holdout) + train.shipping_days.isna().sum()
    assert (predictions.predicted_days >= 0).all()
    mae = (predictions.predicted_days - predictions.shipping_days).abs().mean()
    assert (
        mae
        <= 0.7 * (predictions.shipping_days - train.shipping_days.median()).abs().mean()
    )


def test_lead_times_fall_back_for_unseen_inputs(spark):
    orders = [
        order(1),
        order(2, order_date="2024-08-01"),
        order(3, order_priority=None),
    ]
    unseen = delivery(2, shipping_condition="Drone")
    with_training_data = clean_lines(
        extracts(spark, orders, fulfillment=[delivery(1), unseen])
    )
    without_training_data = clean_lines(extracts(spark, orders, fulfillment=[unseen]))
    assert values(
        predict_shipping_days(with_training_data, CUTOFF), "predicted_days"
    ) == {6.0: 2}
    assert values(
        predict_shipping_days(without_training_data, CUTOFF), "predicted_days"
    ) == {None: 3}


def test_lapse_risk_separates_lapsed_customers(run, periods):
    train, holdout = periods
    scored = run(queries.predict_customer_lapse).set_index("sold_to_customer")
    history = train.groupby("sold_to_customer")
    assert scored.document_count.to_dict() == history.sales_document.nunique().to_dict()
    assert scored.recency_days.to_dict() == {
        customer: (CUTOFF - day).days
        for customer, day in history.order_date.max().items()
    }
    assert (scored.lapsed != scored.index.isin(holdout.sold_to_customer)).all()
    assert scored.lapse_risk.between(0, 1).all()
    risk_diffs = np.subtract.outer(
        scored.lapse_risk[scored.lapsed].to_numpy(),
        scored.lapse_risk[~scored.lapsed].to_numpy(),
    )
    assert (np.sign(risk_diffs).mean() + 1) / 2 >= 0.72


def test_lapse_risk_falls_back_without_training_data(spark):
    orders = valid_orders(
        table(
            spark,
            [order(order_date="2024-06-30"), order(order_date="2025-01-01")],
            ORDERS,
        )
    )
    assert predict_customer_lapse(orders, CUTOFF).collect() == [("C1", 1, 1, True, 0.5)]


def test_recommendations_beat_bestsellers(run, periods):
    train_items, holdout_items = (
        lines.dropna(subset="material_id")
        .groupby("sold_to_customer")
        .material_id.agg(set)
        for lines in periods
    )
    bestsellers = (
        train_items.explode()
        .value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline = pd.Series(
        {
            customer: [item for item in bestsellers if item not in seen][:5]
            for customer, seen in train_items.items()
        }
    )
    ranked = (
        run(queries.recommend_materials)
        .sort_values("rank_no")
        .groupby("sold_to_customer")
    )
    recommendations = ranked.material_id.agg(set)

    def count_hits(recommended):
        return sum(
            not holdout_items.get(customer, set()).isdisjoint(items)
            for customer, items in recommended.items()
        )

    assert (
        recommendations.map(len).to_dict()
        == baseline[baseline.map(bool)].map(len).to_dict()
    )
    assert all(
        train_items[customer].isdisjoint(items)
        for customer, items in recommendations.items()
    )
    assert ranked.score.is_monotonic_decreasing.all()
    assert count_hits(recommendations) >= 1.1 * count_hits(baseline)


def test_recommends_remaining_materials_when_customer_bought_nearly_all(spark):
    rows = [
        order(1, item, sold_to_customer="most", material_id=f"M{item}")
        for item in range(250)
    ]
    rows += [
        order(2, item, sold_to_customer="few", material_id=f"rare{item}")
        for item in range(2)
    ]
    recommendations = recommend_materials(
        valid_orders(table(spark, rows, ORDERS)), CUTOFF
    ).collect()
    assert sorted(
        row.material_id for row in recommendations if row.sold_to_customer == "most"
    ) == ["rare0", "rare1"]
    assert sorted(
        row.rank_no for row in recommendations if row.sold_to_customer == "few"
    ) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    ("model", "key", "estimate"),
    [
        (
            forecast_monthly_revenue,
            ["product_category", "month_start"],
            "forecast_revenue",
        ),
        (predict_customer_lapse, ["sold_to_customer"], "lapse_risk"),
        (recommend_materials, ["sold_to_customer", "material_id"], "score"),
    ],
)
def test_holdout_lines_do_not_leak_into_predictions(odd_lines, model, key, estimate):
    with_holdout, without_holdout = (
        {
            row[:-1]: row[-1]
            for row in model(lines, CUTOFF).select(*key, estimate).collect()
        }
        for lines in (odd_lines, odd_lines.where(col("order_date") < CUTOFF))
    )
    assert with_holdout == pytest.approx(without_holdout)


def test_holdout_shipping_days_do_not_leak_into_predictions(odd_lines):
    delayed = when(col("order_date") >= CUTOFF, 99).otherwise(col("shipping_days"))
    before, after = (
        values(predict_shipping_days(lines, CUTOFF).drop("shipping_days"))
        for lines in (odd_lines, odd_lines.withColumn("shipping_days", delayed))
    )
    assert before == after


def test_category_predictions_meet_accuracy_threshold(run):
    predictions = run(queries.predict_product_category)
    categorized = predictions.dropna(subset="product_category")
    assert predictions.predicted_category.isin(categorized.product_category).all()
    assert (
        categorized.predicted_category == categorized.product_category
    ).mean() >= 0.85


def test_category_prediction_excludes_labels_from_same_material_id(spark):
    def predict(*rows):
        predictions = predict_product_category(table(spark, rows, MATERIALS))
        return sorted(
            values(predictions, "material_id", "predicted_category").elements()
        )

    same_id_rows = [material("A"), material("A"), material("A ", brand="Other")]
    blank_row = material(
        "C", material_description=None, brand=None, product_category=None
    )
    other_row = material("B", product_category="Lights")
    assert predict(*same_id_rows, other_row) == [
        ("A", "Lights"),
        ("A", "Lights"),
        ("B", "Tools"),
    ]
    assert predict(*same_id_rows, blank_row, material("null")) == [
        ("A", None),
        ("A", None),
        ("C", "Tools"),
    ]
