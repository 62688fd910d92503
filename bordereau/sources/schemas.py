"""Schema definitions and validation for the mart and its extract.

The mart has 19 flat tables, which the file extract denormalizes into 13: tables with the same structure are
unioned with an `entity` discriminator column, grace periods and sub-claims are nested as arrays in their parent,
and `customer` holds the policyholders. All `*_timestamp` columns are epoch milliseconds.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LEVELS = ("policy", "exposure", "peril")


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def _infer_column_type(column: str) -> DataType:
    if column == "id" or column.endswith(("_id", "_timestamp")):
        return LongType()
    if column in ("amount", "premium"):
        return DecimalType(18, 4)
    if column in ("discarded", "is_group"):
        return BooleanType()
    return StringType()


def _build_schema(columns: str, **array_columns: str) -> StructType:
    """Build a schema from space-separated column names, inferring types from the mart's naming conventions."""
    fields = [StructField(name, _infer_column_type(name)) for name in columns.split()]
    fields += [
        StructField(name, ArrayType(_build_schema(subfields)))
        for name, subfields in array_columns.items()
    ]
    return StructType(fields)


_POLICY_COLUMNS = (
    "locator policyholder_locator product_name payment_schedule_name currency issued_timestamp "
    "cancellation_timestamp policy_start_timestamp policy_end_timestamp"
)
_GRACE_PERIOD_COLUMNS = "start_timestamp end_timestamp settled_timestamp"
_SEGMENT_COLUMNS = "start_timestamp end_timestamp replaced_timestamp"
_FIELD_COLUMNS = "parent_name parent_locator field_name field_value is_group"
_CLAIM_COLUMNS = "locator policy_locator product_name created_timestamp discarded"
_SUB_CLAIM_COLUMNS = (
    "policy_locator peril_locator loss_reserve_id expense_reserve_id created_timestamp"
)

_SHARED_SCHEMAS = {
    "peril_characteristics": _build_schema(
        "locator peril_locator policy_locator policy_characteristics_locator "
        "exposure_characteristics_locator policy_modification_locator premium start_timestamp "
        "end_timestamp created_timestamp issued_timestamp replaced_timestamp"
    ),
    "policy_modification": _build_schema(
        "locator policy_locator name type effective_timestamp issued_timestamp"
    ),
    "invoice": _build_schema(
        "locator id policy_locator status settlement_status settlement_type created_timestamp "
        "updated_timestamp due_timestamp"
    ),
    "invoice_payment": _build_schema(
        "invoice_locator posted_timestamp reverse_timestamp"
    ),
    "financial_transaction": _build_schema(
        "id policy_locator invoice_locator peril_characteristics_locator policy_modification_locator "
        "type amount posted_timestamp start_timestamp end_timestamp peril_name tax_name fee_name "
        "commission_recipient"
    ),
    "claim_version": _build_schema(
        "id claim_locator claim_status created_timestamp incident_timestamp notification_timestamp"
    ),
    "claim_payable": _build_schema(
        "locator sub_claim_locator reversed_locator amount reserve_type recipient comment created_timestamp"
    ),
}

MART_SCHEMAS: dict[str, StructType] = {
    "policyholder": _build_schema("locator"),
    "policy": _build_schema(_POLICY_COLUMNS),
    "grace_period": _build_schema(f"locator policy_locator {_GRACE_PERIOD_COLUMNS}"),
    "exposure": _build_schema("locator policy_locator name"),
    "peril": _build_schema("locator exposure_locator name"),
    "policy_characteristics": _build_schema(
        f"locator policy_locator {_SEGMENT_COLUMNS}"
    ),
    "exposure_characteristics": _build_schema(
        f"locator exposure_locator {_SEGMENT_COLUMNS}"
    ),
    "policy_characteristics_fields": _build_schema(
        f"id policy_characteristics_locator {_FIELD_COLUMNS}"
    ),
    "exposure_characteristics_fields": _build_schema(
        f"id exposure_characteristics_locator {_FIELD_COLUMNS}"
    ),
    "peril_characteristics_fields": _build_schema(
        f"id peril_characteristics_locator {_FIELD_COLUMNS}"
    ),
    "claim": _build_schema(_CLAIM_COLUMNS),
    "sub_claim": _build_schema(f"locator claim_locator {_SUB_CLAIM_COLUMNS}"),
    **_SHARED_SCHEMAS,
}

# Not every mart has case reserve history, and only the incurred loss reports require it.
OPTIONAL_SCHEMAS = {
    "reserve_version": _build_schema("id reserve_id amount created_timestamp")
}
TABLE_SCHEMAS = MART_SCHEMAS | OPTIONAL_SCHEMAS

EXTRACT_SCHEMAS: dict[str, StructType] = {
    "customer": StructType([StructField("c_custkey", LongType())]),
    "insurance_policy": _build_schema(
        _POLICY_COLUMNS, grace_periods=f"locator {_GRACE_PERIOD_COLUMNS}"
    ),
    "exposure_peril": _build_schema("locator entity owner_locator name"),
    "policy_exposure_characteristics": _build_schema(
        f"locator entity owner_locator {_SEGMENT_COLUMNS}"
    ),
    "characteristics_fields": _build_schema(
        f"id entity characteristics_locator {_FIELD_COLUMNS}"
    ),
    "claim": _build_schema(_CLAIM_COLUMNS, sub_claims=f"locator {_SUB_CLAIM_COLUMNS}"),
    **_SHARED_SCHEMAS,
    **OPTIONAL_SCHEMAS,
}


def check_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Raise `SchemaError` listing every missing or mistyped column. Extra columns are allowed."""
    mismatches = _find_schema_mismatches("", actual, expected)
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")


def conform_to_schema(table: str, df: DataFrame, expected: StructType) -> DataFrame:
    """Upcast narrower integer and decimal columns to their expected types, then validate the schema."""
    actual_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: col(field.name).cast(field.dataType)
        for field in expected
        if _can_upcast(actual_types.get(field.name), field.dataType)
    }
    upcast_df = df.withColumns(casts) if casts else df
    check_schema(table, upcast_df.schema, expected)
    return upcast_df


def _find_schema_mismatches(
    path: str, actual: DataType, expected: DataType
) -> list[str]:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _find_schema_mismatches(path, actual.elementType, expected.elementType)
    if not (isinstance(actual, StructType) and isinstance(expected, StructType)):
        return (
            []
            if actual == expected
            else [f"{path} is {actual.simpleString()}, not {expected.simpleString()}"]
        )
    mismatches = []
    for field in expected:
        field_path = f"{path}.{field.name}" if path else field.name
        if field.name in actual.names:
            mismatches += _find_schema_mismatches(
                field_path, actual[field.name].dataType, field.dataType
            )
        else:
            mismatches.append(f"{field_path} is missing")
    return mismatches


def _can_upcast(actual: DataType | None, expected: DataType) -> bool:
    if actual == expected:
        return False
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= expected.precision - expected.scale
        )
        return integer_digits_fit and actual.scale <= expected.scale
    return isinstance(actual, IntegralType) and isinstance(expected, LongType)
