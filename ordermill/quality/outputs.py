"""The four output tables of a run. The first column of each is the source email's ``path``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import ColumnOrName
from ordermill.operators.rows import filter_without_pushdown
from ordermill.rules import (
    GARBLED_CUSTOMER_NAME,
    NEW_MST,
    SELLER_AS_CUSTOMER,
    UNKNOWN_PRODUCT,
)
from ordermill.schemas import MAIL_LOG, TABLES

# Suggested staff action for each review flag.
REVIEW_ACTIONS = {
    GARBLED_CUSTOMER_NAME: "Ask the dealer to resend with customer details",
    SELLER_AS_CUSTOMER: "Confirm who the real customer is",
    NEW_MST: "Verify the tax code and create the customer",
    UNKNOWN_PRODUCT: "Verify the product code and add the SKU",
}

_DEFERRED_COLUMNS = ("invoice_symbol", "invoice_number", "customer_code")


def accepted_orders(checked: DataFrame) -> DataFrame:
    """Return the accepted order headers. Deferred columns are null until invoicing or loading."""
    header_exprs = (
        f"string(NULL) AS {name}" if name in _DEFERRED_COLUMNS else name
        for name in TABLES["stage_so"]
    )
    return filter_without_pushdown(checked, "accepted").selectExpr(
        "path", *header_exprs
    )


def flatten_order_lines(checked: DataFrame) -> DataFrame:
    """Explode accepted orders into one row per order line."""
    return checked.selectExpr("path", "so_number", "inline(if(accepted, lines, NULL))")


def email_log(outcomes: DataFrame) -> DataFrame:
    """Return the audit log: one row per email, regardless of status."""
    return outcomes.select("path", *MAIL_LOG)


def review_queue(outcomes: DataFrame) -> DataFrame:
    """Return one row per flagged order, including rejected orders, with suggested actions."""
    return (
        filter_without_pushdown(outcomes, "array_size(flags) > 0")
        .withColumns(
            {
                "review_flags": F.array_join("flags", ";"),
                "suggested_action": suggested_action("flags"),
            }
        )
        .select("path", *TABLES["review_required"])
    )


def suggested_action(flags: ColumnOrName) -> Column:
    """Concatenate the suggested actions in flag order, skipping flags with no mapped action."""
    action_map = F.create_map(
        *(F.lit(text) for entry in REVIEW_ACTIONS.items() for text in entry)
    )
    actions = F.transform(
        flags, lambda flag: action_map[F.substring_index(flag, "(", 1)]
    )
    return F.array_join(actions, " | ")
