"""Audits of the stored email log, including reconciliation with stored orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.log import was_accepted
from ordermill.operators.following import with_next_value
from ordermill.operators.joins import lookup_join

_ORDER_NUMBER_PATTERN = r"\ABH[0-9]{2}\.[0-9]{4,15}\z"
_SERIALS_PER_BLOCK = 1 << 16
_MICROSECONDS_PER_BLOCK = 60_000_000


def reconcile_log_and_orders(email_log: DataFrame, sales_order: DataFrame) -> DataFrame:
    """Return order numbers where the log and warehouse disagree, with the reason in ``finding``."""
    finding_expr = """
        CASE
            WHEN order_id IS NULL THEN if(accepted_mails > 0, 'NOT_STORED', NULL)
            WHEN mails = 0 THEN 'NOT_LOGGED'
            WHEN accepted_mails = 0 THEN 'ONLY_REFUSED'
            WHEN accepted_mails > 1 THEN 'ACCEPTED_TWICE'
        END
    """
    return (
        email_log.select("so_number", was_accepted().alias("accepted"))
        .unionByName(
            sales_order.select("so_number", "order_id"), allowMissingColumns=True
        )
        .filter("so_number IS NOT NULL")
        .groupBy("so_number")
        .agg(
            F.expr("min(order_id) AS order_id"),
            F.expr("count(accepted) AS mails"),
            F.expr("count_if(accepted) AS accepted_mails"),
        )
        .selectExpr(
            "so_number",
            f"{finding_expr} AS finding",
            "order_id",
            "mails",
            "accepted_mails",
        )
        .filter("finding IS NOT NULL")
    )


def rejection_recovery(email_log: DataFrame) -> DataFrame:
    """Match each rejected email to the next accepted email for the same order, with the wait time."""
    emails = email_log.filter(
        "so_number IS NOT NULL AND received_at IS NOT NULL"
    ).withColumns({"accepted": was_accepted(), "instant": F.unix_micros("received_at")})
    rejected_emails = emails.filter("NOT accepted")
    # Most orders are never rejected, so filter out their emails before aggregating.
    order_events = (
        lookup_join(
            emails,
            rejected_emails.select("so_number").distinct(),
            "so_number",
            "left_semi",
        )
        .groupBy("so_number", "instant")
        .agg(F.expr("min(log_id) FILTER (WHERE accepted) AS accepted_id"))
    )
    resends = with_next_value(
        order_events,
        "so_number",
        "instant",
        "accepted_id",
        block_size=_MICROSECONDS_PER_BLOCK,
    )
    return lookup_join(rejected_emails, resends, ["so_number", "instant"]).selectExpr(
        "log_id",
        "so_number",
        "processing_status",
        "next_value AS resend_log_id",
        "(next_position - instant) DIV 1000000 AS wait_seconds",
    )


def order_number_gaps(sales_order: DataFrame, email_log: DataFrame) -> DataFrame:
    """Find serial number gaps between stored orders, and count the missing serials in the email log."""
    serials = (
        sales_order.selectExpr("so_number", "true AS stored")
        .union(email_log.selectExpr("so_number", "NULL"))
        .filter(F.col("so_number").rlike(_ORDER_NUMBER_PATTERN))
        .groupBy(
            F.expr("left(so_number, 4) AS series"),
            F.expr("bigint(substr(so_number, 6)) AS serial"),
        )
        .agg(F.expr("max(stored) AS stored"))
    )
    # Group by the next stored serial, so each group holds the previous stored serial and the gap.
    return (
        with_next_value(
            serials, "series", "serial", "stored", block_size=_SERIALS_PER_BLOCK
        )
        .groupBy("series", "next_position")
        .agg(
            F.expr("max(serial) FILTER (WHERE stored) + 1 AS first_missing"),
            F.expr("count_if(stored IS NULL) AS logged"),
        )
        .filter("first_missing < next_position")
        .selectExpr(
            "series",
            "first_missing",
            "next_position - 1 AS last_missing",
            "next_position - first_missing AS missing",
            "logged",
        )
    )
