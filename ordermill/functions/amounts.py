"""Column expressions for quantities and monetary amounts, using exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions import ColumnOrName
from ordermill.rules import DEFAULT_RULES, Rules
from ordermill.schemas import DOCUMENT_MONEY

# An optional sign and digits with at most one comma; dots are allowed anywhere.
_VIETNAMESE_NUMBER_PATTERN = r"(?U)\A\s*+(\.*+[+-]?[0-9.]*+,?[0-9.]*+)\s*+\z"


def locale_decimal(text: ColumnOrName, decimal_type: str = DOCUMENT_MONEY) -> Column:
    """Parse a number formatted like ``1.234.567,50``, returning null if it is malformed or overflows.

    A dot is always a grouping separator, so ``1.5`` parses as 15.
    """
    number = F.regexp_extract(text, _VIETNAMESE_NUMBER_PATTERN, 1)
    return F.translate(number, ",.", ".").try_cast(decimal_type)


def within_tolerance(
    difference: ColumnOrName, amount: ColumnOrName, rules: Rules = DEFAULT_RULES
) -> Column:
    """Check whether ``difference`` is within the rounding tolerance for ``amount``."""
    tolerance = F.greatest(
        F.lit(rules.absolute_tolerance), F.abs(amount) * rules.relative_tolerance
    )
    return F.abs(difference) <= tolerance
