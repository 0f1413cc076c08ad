"""Normalize incoming batches from any source into the format the loader expects."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordermill.functions.text import blank_to_null
from ordermill.operators.rows import filter_without_pushdown
from ordermill.schemas import LINE_AMOUNTS, MAIL_LOG, ORDER_TOTALS, TABLES, Schema

# Sort keys for deduplication. Emails arrive in path order, and the first row is kept. Exports don't
# preserve arrival order, so they are sorted by content, which is also deterministic.
DEALER_ARRIVAL_ORDER = ("order_key",)
DEALER_CONTENT_ORDER = ("customer_name", "address")
LOG_ARRIVAL_ORDER = ("path",)
LOG_CONTENT_ORDER = (
    "received_at",
    "processing_status",
    "so_number",
    "attachment_name",
    "from_address",
    "error_message",
)


@dataclass(frozen=True)
class Batch:
    """A batch of orders, order lines and email log entries.

    ``order_key`` is the join key between lines and orders and defines the load order. It is the email
    path if known, otherwise the order number. ``own_totals_suffice`` means that header totals are known
    to fit the warehouse column types and can be used as a fallback if the line sums overflow.
    """

    orders: DataFrame
    lines: DataFrame
    log: DataFrame
    dealer_precedence: tuple[str, ...]
    log_precedence: tuple[str, ...]
    own_totals_suffice: bool = False

    @classmethod
    def from_mails(cls, validated_mails: DataFrame, log: DataFrame) -> "Batch":
        """Build a batch from the accepted orders in validated emails and the audit log of all emails."""
        log = log.selectExpr(
            "* EXCEPT (from_address)", "nullif(from_address, '') AS from_address"
        )
        orders = prepare_mail_orders(validated_mails)
        lines = prepare_mail_lines(validated_mails)
        return cls(orders, lines, log, DEALER_ARRIVAL_ORDER, LOG_ARRIVAL_ORDER)

    @classmethod
    def from_exports(
        cls, stage_so: DataFrame, stage_ol: DataFrame, stage_log: DataFrame
    ) -> "Batch":
        """Build a batch from exported, possibly hand-edited rows. Empty strings count as null, as in CSV."""
        orders = prepare_staged_orders(stage_so)
        log = prepare_staged_log(stage_log)
        lines = prepare_staged_lines(
            _nullify_empty_strings(stage_ol, TABLES["stage_ol"])
        )
        return cls(
            orders,
            lines,
            log,
            DEALER_CONTENT_ORDER,
            LOG_CONTENT_ORDER,
            own_totals_suffice=True,
        )


def prepare_mail_orders(validated_mails: DataFrame) -> DataFrame:
    """Return the accepted orders with the totals stated in their source documents."""
    return filter_without_pushdown(validated_mails, "accepted").selectExpr(
        "path AS order_key",
        "so_number",
        "string(NULL) AS invoice_symbol",
        "string(NULL) AS invoice_number",
        "order_date",
        "customer_tax_code AS tax_code",
        "customer_name",
        "customer_address AS address",
        *ORDER_TOTALS,
    )


def prepare_mail_lines(validated_mails: DataFrame) -> DataFrame:
    """Explode the lines of accepted orders and round their amounts to the warehouse column types.

    ``line_no`` is the line's actual position in its order. Amounts that overflow the narrower warehouse
    types become null.
    """
    lines = validated_mails.selectExpr(
        "path", "posexplode(if(accepted, lines, NULL)) AS (index, line)"
    )
    return lines.selectExpr(
        "path AS order_key",
        "index + 1 AS line_no",
        "line.product_code",
        "line.product_name",
        *(
            f"try_cast(line.{name} AS {dtype}) AS {name}"
            for name, dtype in LINE_AMOUNTS.items()
        ),
    )


def prepare_staged_orders(stage_so: DataFrame) -> DataFrame:
    """Normalize exported order headers and trim their tax codes. Exported customer codes are ignored."""
    orders = _nullify_empty_strings(stage_so, TABLES["stage_so"])
    return orders.withColumn("tax_code", blank_to_null("customer_tax_code")).selectExpr(
        "so_number AS order_key",
        "so_number",
        "invoice_symbol",
        "invoice_number",
        "order_date",
        "tax_code",
        "customer_name",
        "customer_address AS address",
        *ORDER_TOTALS,
    )


def prepare_staged_lines(stage_ol: DataFrame) -> DataFrame:
    """Normalize exported lines, using the order number as the join key. Units are not stored."""
    return stage_ol.selectExpr(
        "so_number AS order_key",
        "line_no",
        "product_code",
        "nullif(product_name, '') AS product_name",
        *LINE_AMOUNTS,
    )


def prepare_staged_log(stage_log: DataFrame) -> DataFrame:
    """Convert empty strings to null in the optional columns of an exported log."""
    return _nullify_empty_strings(
        stage_log, MAIL_LOG, keep=("message_id", "processing_status")
    )


def _nullify_empty_strings(
    df: DataFrame, schema: Schema, keep: tuple[str, ...] = ("so_number",)
) -> DataFrame:
    optional_columns = [
        name for name, dtype in schema.items() if dtype == "string" and name not in keep
    ]
    return df.selectExpr(
        *(
            f"nullif({name}, '') AS {name}" if name in optional_columns else name
            for name in schema
        )
    )
