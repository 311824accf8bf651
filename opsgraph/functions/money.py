"""Money text to decimal amounts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsgraph.schemas import MONEY

# What is left after removing '$' and ',' and outer white space must be an optional
# sign, then digits with at most one decimal point and at least one digit.
PLAIN_AMOUNT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def parse_amount(text: Column | str, exact: bool = True) -> Column:
    """Parse money text such as '$12,345.67' into decimal(18,2).

    Every '$' and ',' is deleted, then leading and trailing white space; a plain
    signed decimal is rounded half up to cents, anything else (or a value too big
    for decimal(18,2)) becomes NULL. Non-string input is first cast to text. With
    exact=False the value is a double instead, unrounded ('$0.005' gives 0.005);
    double sums then depend on the order rows are added in.
    """
    text = F.col(text) if isinstance(text, str) else text
    stripped = F.regexp_replace(F.regexp_replace(text.cast("string"), "[$,]", ""),
                                r"^\s+|\s+$", "")
    return F.when(stripped.rlike(PLAIN_AMOUNT), stripped.try_cast(MONEY if exact else "double"))


def money_sum(amount: Column | str) -> Column:
    """Exact sum of decimal amounts (NULL skipped), returned as a double."""
    return F.sum(amount).cast("double")


def plain_amount_text(amount: Column | str) -> Column:
    """Decimal amount as plain digits with two decimals, e.g. '-5.00'."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return amount.cast(MONEY).cast("string")


def _with(value: Column, read: Callable[[Column], Column]) -> Column:
    """read(value) with the value computed once, however often `read` uses it."""
    return F.element_at(F.transform(F.array(value), read), 1)


def recover_amount(text: Column | str) -> Column:
    """Read money text that parse_amount rejects or misreads, as decimal(18,2).

    Round brackets around all of it make an unsigned amount negative, one currency code at either
    end is dropped, and a comma before one or two last digits is the decimal point: '($5.00)' is
    -5.00, 'USD 1,200.00' is 1200.00 and '1.234,56' is 1234.56. What still isn't plain becomes NULL.
    """
    text = F.col(text) if isinstance(text, str) else text

    def read(trimmed: Column) -> Column:
        bracketed = trimmed.rlike(r"(?s)^\(.*\)$")
        bare = _with(F.when(bracketed, F.regexp_extract(trimmed, r"(?s)^\((.*)\)$", 1)).otherwise(trimmed), without_code)
        return _with(_with(bare, pointed), lambda plain: F.when(~bracketed, parse_amount(plain)).when(
            ~plain.rlike(r"^\s*[+-]"), (-parse_amount(plain)).cast(MONEY)))

    def without_code(held: Column) -> Column:
        return F.when(held.rlike("^[A-Z]{3}"), F.regexp_replace(held, r"^[A-Z]{3}\s*", "")).otherwise(
            F.regexp_replace(held, r"\s*[A-Z]{3}$", ""))

    def pointed(bare: Column) -> Column:
        whole, cents = (F.regexp_extract(bare, r"(?s)^(.*),([0-9]{1,2})$", i) for i in (1, 2))
        return F.when(cents != "", F.concat(F.regexp_replace(whole, "[,.]", ""), F.lit("."), cents)).otherwise(bare)

    return _with(F.regexp_replace(F.regexp_replace(text, r"\$", ""), r"^\s+|\s+$", ""), read)
