"""Enrich sales rows with the geography and product hierarchy dimensions.

Dimension tables are joined to the sales rows one at a time. Joining them to each other first would
inflate the planner's size estimate and could shuffle the sales rows instead of using a broadcast join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_province(df: DataFrame, dealer: DataFrame, province: DataFrame) -> DataFrame:
    """Add the province columns of each row's dealer; null if the dealer or province is unknown."""
    dealer_provinces = dealer.selectExpr("customer_code", "province_id AS _home")
    joined = df.join(dealer_provinces, "customer_code", "left")
    return joined.join(province, F.expr("_home = province_id"), "left").drop("_home")


def with_product_group(
    lines: DataFrame, product: DataFrame, product_line: DataFrame
) -> DataFrame:
    """Filter lines to known products and add ``line_id_fk`` and ``group_code`` (null if missing)."""
    products = product.selectExpr("product_code", "line_id AS line_id_fk")
    groups = product_line.selectExpr("line_id AS line_id_fk", "group_code")
    return lines.join(products, "product_code").join(groups, "line_id_fk", "left")
