"""Reports on the stored email log: processing latency and top senders of failed or flagged emails."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import seconds_between, utc_date
from ordermill.functions.text import trim
from ordermill.rules import OK

_PERCENTILES = (50, 90, 99)
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def approx_processing_delay(email_log: DataFrame) -> DataFrame:
    """Return approximate delay percentiles and the exact maximum, by month received and status."""
    quantiles = ", ".join(f"{percentile / 100}" for percentile in _PERCENTILES)
    return (
        email_log.filter("received_at IS NOT NULL AND processed_at IS NOT NULL")
        .withColumn("delay", seconds_between("received_at", "processed_at"))
        .groupBy(
            F.trunc(utc_date("received_at"), "month").alias("month"),
            "processing_status",
        )
        .agg(
            F.expr("count(*) AS mails"),
            F.expr(
                f"percentile_approx(delay, array({quantiles}), {_QUANTILE_ACCURACY}) AS delays"
            ),
            F.expr("max(delay) AS max_seconds"),
        )
        .selectExpr(
            "* EXCEPT (delays, max_seconds)",
            *(
                f"delays[{i}] AS p{percentile}_seconds"
                for i, percentile in enumerate(_PERCENTILES)
            ),
            "max_seconds",
        )
    )


def heavy_senders(
    email_log: DataFrame, min_share: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return senders accounting for at least ``min_share`` of the emails that failed or needed review.

    Counts are exact. Map-side partial aggregation keeps the shuffle small enough that a
    frequent-items sketch would bring no benefit.
    """
    sender_counts = (
        email_log.filter(f"processing_status <> '{OK}'")
        .groupBy(F.lower(trim("from_address")).alias("sender"))
        .agg(F.expr("count(*) AS mails"))
        .filter("sender <> ''")
    )
    with_total = sender_counts.withColumn(
        "total_mails", sender_counts.selectExpr("sum(mails)").scalar()
    )
    return with_total.filter(f"mails >= total_mails * {min_share:f}")
