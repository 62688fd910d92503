"""Python values as columns."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

Operand = Column | str | int


def as_column(operand: Operand) -> Column:
    """A string names a column; a number is a literal."""
    if isinstance(operand, Column):
        return operand
    return col(operand) if isinstance(operand, str) else lit(operand)


def collection_literal(values: list | dict, data_type: str) -> Column:
    """An array or map literal that reaches the JVM in one call, however long it is."""
    return from_json(lit(json.dumps(values)), data_type)
