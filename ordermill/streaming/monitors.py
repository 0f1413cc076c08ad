"""Live monitoring tables for staff: order status, daily flag alerts and daily revenue.

None of them uses a watermark, so late-arriving rows always count toward their own order or day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ordermill.functions.dates import utc_date
from ordermill.functions.log import share_and_alert
from ordermill.operators.joins import filter_to_key_range
from ordermill.quality.summaries import count_flags
from ordermill.reports.dimensions import with_product_group, with_province
from ordermill.rules import DEFAULT_RULES, Rules
from ordermill.storage import escape_glob
from ordermill.streaming.merged_table import MergeTableSpec

_LATEST_OUTCOME_COLUMNS = ("log_id", "processing_status", "error_message")

ORDER_STATUS = MergeTableSpec(
    schema={
        "so_number": "string",
        "mails": "bigint",
        "first_received": "timestamp",
        "last_received": "timestamp",
        "log_id": "bigint",
        "processing_status": "string",
        "error_message": "string",
    },
    key=["so_number"],
    # New mails mostly refer to recent orders, so co-locating ranges of 10,000 order numbers
    # limits how many partitions each batch rewrites.
    partition="pmod(xxhash64(left(so_number, length(so_number) - 4)), 1024)",
    combine=[
        "sum(mails) AS mails",
        "min(first_received) AS first_received",
        "max(last_received) AS last_received",
        *(
            f"max_by({name}, struct(last_received, log_id)) AS {name}"
            for name in _LATEST_OUTCOME_COLUMNS
        ),
    ],
)

DAILY_REVENUE = MergeTableSpec(
    schema={
        "order_date": "date",
        "region": "string",
        "group_code": "string",
        "lines": "bigint",
        "quantity": "decimal(20,2)",
        "revenue": "decimal(25,2)",
    },
    key=["order_date", "region", "group_code"],
    partition="year(order_date)",
    combine=[f"sum({name}) AS {name}" for name in ("lines", "quantity", "revenue")],
)

_FLAG_ALERTS_SCHEMA = (
    "day date, flag string, flagged bigint, mails bigint, share double, alert boolean"
)


def track_order_status(email_log: DataFrame, out_dir: str) -> DataStreamWriter:
    """Incrementally update ``ORDER_STATUS`` from a stream of ``email_log`` rows.

    An order's outcome comes from its most recently received mail, not the most recently logged one.
    """
    updates = email_log.filter("so_number IS NOT NULL").selectExpr(
        "so_number",
        "1 AS mails",
        "received_at AS first_received",
        "received_at AS last_received",
        *_LATEST_OUTCOME_COLUMNS,
    )
    return _create_stream_writer(updates, out_dir).foreachBatch(
        lambda batch_df, batch_id: ORDER_STATUS.merge(batch_df, batch_id, out_dir)
    )


def track_daily_revenue(
    order_lines: DataFrame,
    sales_order: DataFrame,
    product: DataFrame,
    product_line: DataFrame,
    dealer: DataFrame,
    province: DataFrame,
    out_dir: str,
) -> DataStreamWriter:
    """Incrementally update ``DAILY_REVENUE`` from a stream of ``order_line`` rows.

    The joins run inside ``foreachBatch`` so that only the batch's ``order_id`` range is read and
    adaptive query execution can handle skewed join keys.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders = filter_to_key_range(batch_df, sales_order, "order_id")
        enriched_lines = with_product_group(
            batch_df.join(orders, "order_id"), product, product_line
        )
        sales = with_province(enriched_lines, dealer, province).selectExpr(
            "order_date",
            "nvl(region, '') AS region",
            "nvl(group_code, '') AS group_code",
            "1 AS lines",
            "quantity",
            "line_total AS revenue",
        )
        DAILY_REVENUE.merge(sales, batch_id, out_dir)

    return _create_stream_writer(order_lines, out_dir).foreachBatch(merge_batch)


def track_flag_alerts(
    email_log: DataFrame, out_dir: str, rules: Rules = DEFAULT_RULES
) -> DataStreamWriter:
    """Track the daily share of mails with each flag from a stream of ``email_log`` rows.

    The state holds one count per day and flag.
    """
    dated_log = email_log.filter("received_at IS NOT NULL").withColumn(
        "day", utc_date("received_at")
    )
    counts = count_flags(dated_log, "day")

    def write_alerts(all_counts: DataFrame, _batch_id: int) -> None:
        alerts = (
            all_counts.selectExpr("*", "max(flagged) OVER (PARTITION BY day) AS mails")
            .filter("flag IS NOT NULL")
            .withColumns(share_and_alert("flagged", "mails", rules))
        )
        alerts.write.mode("overwrite").parquet(f"{out_dir}/table")

    return (
        _create_stream_writer(counts, out_dir)
        .outputMode("complete")
        .foreachBatch(write_alerts)
    )


def read_flag_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table written by ``track_flag_alerts``, with one row per day and flag."""
    return spark.read.schema(_FLAG_ALERTS_SCHEMA).parquet(
        escape_glob(f"{out_dir}/table")
    )


def _create_stream_writer(stream_df: DataFrame, out_dir: str) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", f"{out_dir}/_progress")
