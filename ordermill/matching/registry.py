"""Validate new dealers against an extract of the national tax registry."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.names import fold_name
from ordermill.functions.text import blank_to_null
from ordermill.matching.dealers import filter_unknown_dealer_orders
from ordermill.operators.joins import broadcast_if_small, lookup_join
from ordermill.operators.rows import deduplicate_by_key
from ordermill.storage import pin_counted

# A tax code has ten digits, plus a three-digit suffix for a branch.
_TAX_CODE_PATTERN = r"\A[0-9]{10}([0-9]{3})?\z"


def get_registry_as_of(registry: DataFrame, as_of: date) -> DataFrame:
    """Return each tax code's latest entry effective on ``as_of``, breaking ties by highest ``entry_id``."""
    effective_entries = registry.filter(F.col("effective_date") <= F.lit(as_of))
    return deduplicate_by_key(
        effective_entries, "tax_code", ["-unix_date(effective_date)", "~entry_id"]
    )


def verify_tax_codes(
    stage_so: DataFrame,
    dealer: DataFrame,
    tax_registry: DataFrame,
    as_of: date,
    max_edits: int = 2,
) -> DataFrame:
    """Return a ``verdict``, as of the given date, for each tax code a batch would add to the dealer master.

    The dealer's most frequent name is compared with the registered name, ignoring case and accents.
    Only CONFIRMED needs no follow-up. Otherwise the first of these applies: MALFORMED or
    NOT_REGISTERED if no entry is in effect, CLOSED, NAME_MISSING on either side, and NAME_DIFFERS.
    """
    orders = filter_unknown_dealer_orders(stage_so, dealer)
    name_counts = orders.groupBy(
        "tax_code", blank_to_null("customer_name").alias("customer_name")
    ).count()
    most_frequent_names = deduplicate_by_key(
        name_counts, "tax_code", ["customer_name IS NULL", "-count", "customer_name"]
    )
    new_dealers, dealer_count = pin_counted(most_frequent_names)

    trimmed_registry = tax_registry.withColumns(
        {column: blank_to_null(column) for column in ("tax_code", "registered_name")}
    )
    entries = lookup_join(
        trimmed_registry,
        broadcast_if_small(new_dealers.select("tax_code"), dealer_count),
        "tax_code",
        "left_semi",
    )
    compared = new_dealers.join(
        get_registry_as_of(entries, as_of), "tax_code", "left"
    ).withColumn(
        "name_distance",
        F.levenshtein(fold_name("customer_name"), fold_name("registered_name")),
    )
    verdict_sql = f"""
        CASE
            WHEN entry_id IS NULL THEN if(tax_code RLIKE r'{_TAX_CODE_PATTERN}', 'NOT_REGISTERED', 'MALFORMED')
            WHEN NOT is_trading THEN 'CLOSED'
            WHEN name_distance IS NULL THEN 'NAME_MISSING'
            WHEN name_distance <= {max_edits} THEN 'CONFIRMED'
            ELSE 'NAME_DIFFERS'
        END AS verdict
    """
    return compared.selectExpr(
        "tax_code",
        "customer_name",
        "registered_name",
        "effective_date",
        "name_distance",
        verdict_sql,
    )
