"""Books of business. A book is one product in one currency, the coarsest grain at which amounts can be summed."""

from pyspark.sql import DataFrame

from bordereau.sources.mart import Mart

BOOK_KEYS = ("product_name", "currency")


def policy_books(mart: Mart) -> DataFrame:
    """Return a lookup table from `policy_locator` to its book keys."""
    return mart.keyed("policy", *BOOK_KEYS)
