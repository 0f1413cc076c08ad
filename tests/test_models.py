"""Evaluate the models on held-out data."""

import unicodedata
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.definitions import load_sql_definition
from ordermill.models import queries
from ordermill.models.body_name import predict_body_name
from ordermill.models.demand import forecast_line_demand
from ordermill.models.lapse import predict_dealer_lapse
from ordermill.models.product_line import predict_product_line
from ordermill.models.recommend import recommend_products
from ordermill.models.segments import segment_dealers
from ordermill.sources.tables import read_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    table,
)


@pytest.fixture
def duck(large_data_dir):
    return connect_duckdb(large_data_dir)


def test_predicts_product_lines_for_held_out_codes(spark, large_data_dir, duck):
    predictions = queries.predict_product_line(spark, large_data_dir).toPandas()
    labelled = predictions.dropna(subset="known_line_id")
    assert len(labelled) >= 1_000
    assert (labelled.known_line_id == labelled.predicted_line_id).mean() >= 0.85
    assert (
        predictions.predicted_line_id.notna().all()
        and predictions.confidence.between(0, 1).all()
    )
    expected_sql = """
        SELECT DISTINCT product_code, product_name FROM stage_ol
        WHERE product_code IS NOT NULL AND product_name IS NOT NULL
    """
    assert_same_rows(
        zip(predictions.product_code, predictions.product_name),
        duck.sql(expected_sql).fetchall(),
    )


def test_product_line_prediction_has_no_label_leakage(spark):
    products = [(f"P{i}", f"name{i}", i) for i in range(12)]
    master = table(spark, "product", "product_code product_name line_id", *products)
    lines = table(
        spark,
        "stage_ol",
        "product_code product_name",
        *(p[:2] for p in products),
        ("X", ""),
    )
    predictions = collect_sorted_rows(
        predict_product_line(lines, master), "known_line_id predicted_line_id"
    )
    assert len(predictions) == 13
    assert all(
        prediction in range(12) and prediction != label
        for label, prediction in predictions
    )


def test_names_predicted_from_unlabelled_bodies_match_documents(
    spark, large_data_dir, duck
):
    duck.register("predicted", queries.learn_body_name(spark, large_data_dir).toArrow())
    ((evaluated, correct, not_in_body, null_mismatches),) = duck.sql(f"""
        SELECT count(*) FILTER (contains(body_text, customer_name)),
            count(*) FILTER (predicted_name = customer_name),
            count(*) FILTER (NOT contains(body_text, predicted_name)),
            count(*) FILTER ((predicted_name IS NULL) <> (confidence IS NULL))
        FROM predicted JOIN order_docs USING (path)
        LEFT JOIN ({load_sql_definition("document_customers")}) USING (path)
    """).fetchall()
    assert evaluated >= 100 and correct / evaluated >= 0.9
    assert (not_in_body, null_mismatches) == (0, 0)


def test_body_name_prediction_handles_edge_cases(spark):
    # The emails are synthetic.
    name = "CÔNG TY TNHH GIÓ NAM"
    decomposed = unicodedata.normalize("NFD", name)
    labelled = {
        letter: f"Xin chào,\nTên: {name} {letter}\nMST: 12345678"
        for letter in "ABCDEFGH"
    }
    edge_cases = {
        "a": f"<p>Bên mua: {name} <br>MST: 1</p>",
        "b": "Xin chào,",
        "c": "<br>",
    }
    edge_cases |= {"d": " \n", "e": None, "f": decomposed}
    docs = table(
        spark, "order_docs", "path body_text", *labelled.items(), *edge_cases.items()
    )
    predictions = collect_sorted_rows(predict_body_name(docs), "path predicted_name")
    assert predictions == [("a", name), ("b", None), ("c", None), ("f", decomposed)]
    assert collect_sorted_rows(predict_body_name(docs.where("path = 'a'"))) == [
        ("a", None, None)
    ]


@pytest.mark.parametrize("folder", ["data_dir", "large_data_dir"])
def test_forecast_error_is_within_tolerance_of_baseline(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    forecast = queries.forecast_line_demand(spark, input_dir).cache()
    expected_sql = """
        WITH sold AS (
            SELECT p.line_id, order_date, quantity
            FROM order_line JOIN sales_order USING (order_id) JOIN product p USING (product_code)
            WHERE quantity > 0 AND p.line_id IS NOT NULL
        )
        SELECT line_id AS line_id_fk, week_start,
            coalesce(sum(quantity) FILTER (order_date - week_start BETWEEN 0 AND 6), 0) AS actual,
            coalesce(sum(quantity) FILTER (DATE '2026-02-02' - order_date BETWEEN 1 AND 56), 0) / 8
                AS baseline
        FROM sold, (SELECT DATE '2026-02-02' + unnest([0, 7, 14, 21]) AS week_start)
        GROUP BY line_id, week_start HAVING min(order_date) < DATE '2026-02-02'
    """
    assert_matches_sql(
        forecast.drop("forecast"), connect_duckdb(input_dir), expected_sql
    )
    error_ratio, min_forecast, null_count = forecast.selectExpr(
        "sum(abs(forecast - actual)) / sum(abs(baseline - actual))",
        "min(forecast)",
        "count_if(forecast IS NULL)",
    ).first()
    assert error_ratio <= 1.1 and min_forecast >= 0 and null_count == 0


def test_forecast_extends_steady_demand_and_excludes_returns(spark):
    start = date(2026, 2, 2)
    order_dates = [start + timedelta(weeks=week) for week in range(-30, 1)]
    steady_lines = [
        (order_id, "steady", quantity)
        for order_id in range(1, 31)
        for quantity in (6, -4)
    ]
    other_lines = [
        (30, "new", 8),
        (31, "unreleased", 1),
        (1, "lineless", 1),
        (99, "steady", 1),
    ]
    products = [("steady", 1), ("new", 2), ("unreleased", 3), ("lineless", None)]
    forecast = forecast_line_demand(
        table(
            spark,
            "order_line",
            "order_id product_code quantity",
            *steady_lines,
            *other_lines,
        ),
        table(spark, "sales_order", "order_date", *zip(order_dates)),
        table(spark, "product", "product_code line_id", *products),
        start,
        weeks=1,
    )
    assert_same_rows(
        forecast, [(1, start, 0, 6.0, 6.0), (2, start, 0, 1.0, (1 + 8) / 2)]
    )


def test_future_orders_do_not_leak_into_forecast_or_risk(spark, data_dir):
    lines, orders, product = read_tables(
        spark, data_dir, "order_line", "sales_order", "product"
    )
    cutoff = date(2025, 12, 1)
    prior_orders = orders.where(f"order_date < DATE '{cutoff}'")

    def get_forecasts(history):
        return collect_sorted_rows(
            forecast_line_demand(lines, history, product, cutoff), "line_id_fk forecast"
        )

    def get_risks(history):
        return dict(
            collect_sorted_rows(
                predict_dealer_lapse(history, cutoff), "customer_code risk"
            )
        )

    assert_same_rows(get_forecasts(orders), get_forecasts(prior_orders))
    assert get_risks(orders) == pytest.approx(get_risks(prior_orders))


def test_lapsed_dealers_have_higher_risk_scores(spark, large_data_dir, duck):
    scored = queries.predict_dealer_lapse(spark, large_data_dir)
    expected_sql = """
        SELECT customer_code, count(*) FILTER (order_date < '2025-12-01') AS prior_orders,
            DATE '2025-12-01' - max(order_date) FILTER (order_date < '2025-12-01') AS days_idle,
            NOT bool_or(order_date BETWEEN '2025-12-01' AND '2026-02-28') AS lapsed
        FROM sales_order WHERE customer_code IS NOT NULL GROUP BY 1 HAVING prior_orders > 0
    """
    assert_matches_sql(scored.drop("risk"), duck, expected_sql)
    dealers = scored.toPandas()
    margins = np.subtract.outer(
        *(dealers.risk[dealers.lapsed == x].to_numpy() for x in (True, False))
    )
    assert (np.sign(margins).mean() + 1) / 2 >= 0.78


def test_lapse_risk_defaults_to_half_without_history(spark):
    orders = table(spark, "sales_order", "customer_code", ("A",), (None,))
    assert collect_sorted_rows(predict_dealer_lapse(orders, date(2026, 3, 11))) == [
        ("A", 1, 1, True, 0.5)
    ]


def test_segments_explain_most_of_the_variance(spark, large_data_dir, duck):
    segments = (
        queries.segment_dealers(spark, large_data_dir)
        .toPandas()
        .set_index("customer_code")
    )
    lines = duck.sql(
        f"SELECT customer_code, group_code FROM ({load_sql_definition('sold_lines')})"
    ).df()
    counts = lines.dropna().value_counts().unstack(fill_value=0)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    segments = segments.loc[profiles.index]
    distances = np.linalg.norm(
        profiles - profiles.groupby(segments.segment).transform("mean"), axis=1
    )
    assert (
        set(segments.segment) == {1, 2, 3, 4, 5}
        and (segments.lines == counts.sum(axis=1)).all()
    )
    assert np.allclose(segments.distance, distances)
    assert (distances**2).sum() <= 0.45 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_single_dealer_forms_one_segment(spark, data_dir):
    lines, orders = read_tables(spark, data_dir, "order_line", "sales_order")
    masters = read_tables(spark, data_dir, "product", "product_line")
    segments = segment_dealers(
        lines, orders.where("customer_code = 'KH-00001'"), *masters
    )
    assert collect_sorted_rows(segments, "segment distance") == [(1, 0.0)]
    assert segment_dealers(lines, orders.limit(0), *masters).isEmpty()


def test_recommendations_outperform_best_seller_baseline(spark, large_data_dir, duck):
    duck.register(
        "recommended", queries.recommend_products(spark, large_data_dir).toArrow()
    )
    ((hits, best_seller_hits, already_purchased, malformed_lists),) = duck.sql(f"""
        WITH bought AS (
            SELECT DISTINCT customer_code, product_code, order_date < '2026-01-01' AS early
            FROM ({load_sql_definition("sold_lines")})
            WHERE quantity > 0 AND is_active AND customer_code IS NOT NULL
        ), earlier AS (FROM bought WHERE early), later AS (FROM bought WHERE NOT early),
        dealers AS (SELECT DISTINCT customer_code FROM earlier),
        best_sellers AS (
            FROM (FROM dealers, (SELECT product_code, count(*) AS buyers FROM earlier GROUP BY 1))
            ANTI JOIN earlier USING (customer_code, product_code)
            QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY buyers DESC, product_code) <= 10
        ), lists AS (
            SELECT list(position ORDER BY score DESC, position) AS positions,
                count(DISTINCT product_code) AS n
            FROM dealers FULL JOIN recommended USING (customer_code) GROUP BY customer_code
        )
        SELECT (SELECT count(*) FROM recommended JOIN later USING (customer_code, product_code)),
            (SELECT count(*) FROM best_sellers JOIN later USING (customer_code, product_code)),
            (SELECT count(*) FROM recommended JOIN earlier USING (customer_code, product_code)),
            (SELECT count(*) FROM lists WHERE n <> 10 OR positions <> range(1, 11))
    """).fetchall()
    assert hits >= 1.3 * best_seller_hits
    assert (already_purchased, malformed_lists) == (0, 0)


def test_recommendations_match_brute_force_top_k(spark):
    rng = np.random.default_rng(4)
    line_ids = rng.integers(0, 5, 60)
    purchases = rng.poisson(0.3, (12, 60))
    popularity = purchases.sum(axis=0) + 1
    same_line = line_ids[:, None] == line_ids
    scores = (purchases @ same_line) * popularity / (
        popularity @ same_line
    ) + 10 * popularity / popularity.sum()
    scores = np.where(
        purchases > 0, 0, scores / (purchases.sum(axis=1, keepdims=True) + 10)
    )

    lines = [
        (dealer + 1, f"P{code}")
        for (dealer, code), n in np.ndenumerate(purchases)
        for _ in range(n)
    ]
    products = [
        (f"P{code}", int(line_id), True) for code, line_id in enumerate(line_ids)
    ]
    recommended = recommend_products(
        table(spark, "order_line", "order_id product_code", *lines),
        table(spark, "sales_order", "customer_code", *zip("ABCDEFGHIJKL")),
        table(spark, "product", "product_code line_id is_active", *products),
        date(2027, 1, 1),
        top=3,
    )
    top_scores = -np.sort(-scores)[:, :3]
    assert np.allclose(
        [
            row[2]
            for row in collect_sorted_rows(recommended, "customer_code position score")
        ],
        top_scores.ravel(),
    )


def test_recommends_all_candidates_when_fewer_than_top_k(spark):
    products = [
        ("A", 1, True),
        ("B", 1, True),
        ("C", None, True),
        ("D", 1, False),
        ("E", 2, None),
    ]
    recommended = recommend_products(
        table(
            spark,
            "order_line",
            "order_id product_code quantity",
            (1, "A", 1),
            (1, "C", -1),
            (2, "D", 1),
        ),
        table(spark, "sales_order", "customer_code", ("X",), ("Y",)),
        table(spark, "product", "product_code line_id is_active", *products),
        date(2027, 1, 1),
    )
    assert collect_sorted_rows(recommended, "customer_code position product_code") == [
        ("X", 1, "B"),
        ("X", 2, "C"),
    ]


def test_ranking_partition_size_stays_bounded_as_dealer_count_grows(spark, configure):
    configure({"spark.sql.files.maxPartitionBytes": "128k"})
    products = [(f"P{code}", code % 3, True) for code in range(20)]
    product = table(spark, "product", "product_code line_id is_active", *products)

    def get_max_partition_rows(dealer_count: int) -> int:
        ids = spark.range(dealer_count).toDF("order_id")
        lines = ids.selectExpr(
            "*", "concat('P', order_id % 20) AS product_code", "1 AS quantity"
        )
        orders = ids.selectExpr(
            "*", "string(order_id) AS customer_code", "DATE '2025-01-01' AS order_date"
        )
        recommended = recommend_products(lines, orders, product, date(2026, 1, 1))
        partition_sizes = np.bincount(
            recommended.select(F.spark_partition_id()).toArrow()[0]
        )
        assert partition_sizes.sum() == 10 * dealer_count
        return partition_sizes.max()

    base_dealer_count = 200 * spark.sparkContext.defaultParallelism
    assert get_max_partition_rows(4 * base_dealer_count) < 1.5 * get_max_partition_rows(
        base_dealer_count
    )
