"""Insurance reporting on Spark: coverage, premium, ledger and claims, from a policy data mart."""

from bordereau.functions.dates import Months, to_epoch_millis
from bordereau.sources.extract import read_extract
from bordereau.sources.mart import Mart, read_catalog, read_tables

__all__ = [
    "Mart",
    "Months",
    "read_catalog",
    "read_extract",
    "read_tables",
    "to_epoch_millis",
]
