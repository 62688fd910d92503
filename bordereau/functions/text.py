"""Normalization of manually entered custom field values."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, translate, trim, when

from bordereau.functions.money import MONEY

# Up to twelve integer digits and two decimal places, with no sign or thousands separator.
_PLAIN_AMOUNT = r"\A[0-9]{1,12}(\.[0-9]{1,2})?\z"


def category(value: Column | str) -> Column:
    """Trim and lowercase a label such as a territory, returning null if it is blank."""
    return nullif(lower(trim(value)), lit(""))


def identifier(value: Column | str) -> Column:
    """Trim a code such as a VIN and uppercase its ASCII letters, returning null if it is blank."""
    return nullif(translate(trim(value), ascii_lowercase, ascii_uppercase), lit(""))


def readable_amount(value: Column | str) -> Column:
    """Parse a plain decimal string as an amount, returning null for values such as `n/a` or `12,500`."""
    trimmed = trim(value)
    return when(trimmed.rlike(_PLAIN_AMOUNT), trimmed.try_cast(MONEY))
