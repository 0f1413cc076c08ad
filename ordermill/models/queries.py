"""Query entry points that run the models on a data directory.

The default dates are early enough for each prediction to be evaluated against the stored orders.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import body_name, demand, lapse, product_line, recommend, segments
from ordermill.operators.rows import repartition_small_scan
from ordermill.sources.tables import read_table, read_tables

_SALES_TABLES = ("order_line", "sales_order", "product")


def predict_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each staged product's line from its name, for staff to confirm."""
    return product_line.predict_product_line(
        *read_tables(spark, data_dir, "stage_ol", "product")
    )


def learn_body_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the dealer name in email bodies that have no known field label."""
    bodies = read_table(spark, data_dir, "order_docs").select("path", "body_text")
    return body_name.predict_body_name(repartition_small_scan(bodies))


def forecast_line_demand(
    spark: SparkSession, data_dir: str, start: date = date(2026, 2, 2)
) -> DataFrame:
    """Return four weeks of forecast and actual demand per product line."""
    return demand.forecast_line_demand(
        *read_tables(spark, data_dir, *_SALES_TABLES), start
    )


def predict_dealer_lapse(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 12, 1)
) -> DataFrame:
    """Predict each dealer's risk of placing no order in the 90 days starting at ``cut_off``."""
    return lapse.predict_dealer_lapse(
        read_table(spark, data_dir, "sales_order"), cut_off
    )


def segment_dealers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dealers into five segments by the mix of product groups they order."""
    return segments.segment_dealers(
        *read_tables(spark, data_dir, *_SALES_TABLES, "product_line")
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cut_off: date = date(2026, 1, 1)
) -> DataFrame:
    """Recommend ten active products to each dealer that it hadn't ordered before ``cut_off``."""
    return recommend.recommend_products(
        *read_tables(spark, data_dir, *_SALES_TABLES), cut_off
    )
