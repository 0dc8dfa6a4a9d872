"""Money parsing and summing.

Prices arrive as text. The rule the gold layer applies is to delete every
thousands separator (a comma by default) and read the rest as a number; so
``1,250.00`` is 1250.00 and the Brazilian ``89,90`` becomes 8990.00. Text that is
not a plain number after that (empty text, a currency prefix, letters) parses to
NULL in lenient mode and raises in strict mode.

Amounts are summed as decimals so totals do not depend on row order, then
rounded half-up and handed out as doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Digits with an optional sign and decimal point, optionally padded by blanks.
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\s*$"

AMOUNT_TYPE = DecimalType(18, 2)
# Wide enough to add up any number of amounts without overflow.
TOTAL_TYPE = DecimalType(38, 2)


def strip_separators(text: Column, separators: Sequence[str] = (",",)) -> Column:
    """Remove every occurrence of each separator from the text."""
    for sep in separators:
        text = F.replace(text, F.lit(sep), F.lit(""))
    return text


def parse_amount(
    text: Column | str,
    separators: Sequence[str] = (",",),
    lenient: bool = True,
    dtype: DecimalType = AMOUNT_TYPE,
) -> Column:
    """Price text to a decimal amount, rounding half-up to the type's scale."""
    col = F.col(text) if isinstance(text, str) else text
    cleaned = strip_separators(col, separators)
    if lenient:
        return F.when(cleaned.rlike(PLAIN_NUMBER), cleaned.try_cast(dtype))
    return cleaned.cast(dtype)


def amount_sum(amount: Column | str) -> Column:
    """Exact decimal sum of amounts (NULLs ignored; NULL when all are NULL)."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(col.cast(TOTAL_TYPE))


def to_money(total: Column, places: int = 4) -> Column:
    """Round a decimal total half-up and return it as a double."""
    return F.round(total, places).cast("double")
