"""Business rules and constants shared by all jobs."""

from dataclasses import dataclass
from datetime import UTC, datetime
from decimal import Decimal
from typing import NamedTuple

# Processing statuses: every email is assigned exactly one.
OK = "OK"
REVIEW_REQUIRED = "REVIEW_REQUIRED"
NO_ATTACHMENT = "NO_ATTACHMENT"
PARSE_ERROR = "PARSE_ERROR"
VALIDATION_ERROR = "VALIDATION_ERROR"

# Review flags. Hard flags reject the order; the others only mark it for manual review.
GARBLED_CUSTOMER_NAME = "GARBLED_CUSTOMER_NAME"
SELLER_AS_CUSTOMER = "SELLER_AS_CUSTOMER"
NEW_MST = "NEW_MST"
UNKNOWN_PRODUCT = "UNKNOWN_PRODUCT"
HARD_FLAGS = (GARBLED_CUSTOMER_NAME, SELLER_AS_CUSTOMER)


@dataclass(frozen=True)
class Rules:
    """Wholesaler-specific configuration."""

    seller_name: str = "Lữ Hạc"
    seller_tax_code: str = "0000000042"
    mail_folder: str = "emails"
    sidecar_folder: str = "pdfs"
    default_unit: str = "Chiếc"
    new_dealer_prefix: str = "KH-NEW-"
    # Two amounts match if they differ by at most the greater of the absolute (VND) and relative tolerances.
    absolute_tolerance: Decimal = Decimal("10")
    relative_tolerance: Decimal = Decimal("0.00001")
    # A flag raised on more than this share of emails needs a bulk fix rather than individual review.
    alert_share: Decimal = Decimal("0.1")


DEFAULT_RULES = Rules()


class Month(NamedTuple):
    """A fiscal month. The fiscal year is the calendar year."""

    year: int
    month: int


# The query entry points use a fixed run timestamp and closing month so that results are reproducible.
RUN_AT = datetime(2026, 4, 15, tzinfo=UTC)
CLOSING_MONTH = Month(2026, 3)
