"""Tests for serializing custom fields to JSON and flattening them into columns. All personal names are fictional."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from bordereau.operators.fields import (
    field_cells,
    pack_field_lists,
    flatten_fields,
    unpack_field_lists,
)
from bordereau.sources.schemas import EXTRACT_SCHEMAS
from tests.support.compare import create_df, explain_plan, collect_sorted_rows
from tests.support.extracts import EDGE_CASE_TEXTS

SEGMENTS_SCHEMA = (
    "n int, policy_characteristics_locator string, exposure_characteristics_locator string, "
    "peril_characteristics_locator string"
)


def policy_fields(spark, *rows):
    """Create a DataFrame of fields for policy segment `S` from (id, group, instance, name, value) tuples."""
    return create_df(
        spark,
        EXTRACT_SCHEMAS["characteristics_fields"],
        [(field_id, "policy", "S", *rest, False) for field_id, *rest in rows],
    )


@pytest.fixture
def household(spark):
    return policy_fields(
        spark,
        (9, None, None, "discount", "paperless"),
        (8, None, "stray", "discount", "loyal"),
        (10, None, None, "discount", ""),
        (1, "drivers", "empty", "last", None),
        (2, "drivers", "z", "first", "Ana"),
        (3, "drivers", None, "last", "Orr"),
        (4, "drivers", "a", "last", "Vey"),
        (5, "drivers", "z", "last", "Ulm"),
        (6, None, None, "drivers_1_last", "clash"),
    )


def test_packed_json_is_compact_ordered_and_preserves_nulls(spark):
    fields_df = policy_fields(
        spark, (2**62, "drivers", "D", "name", 'Zoë "Z"\n'), (1, None, None, None, None)
    )
    assert pack_field_lists(
        fields_df, ["characteristics_locator"], "json"
    ).first().json == (
        '[{"parent_name":"","parent_locator":"","field_name":null,"id":1,"field_value":null},'
        '{"parent_name":"drivers","parent_locator":"D","field_name":"name","id":4611686018427387904,'
        '"field_value":"Zoë \\"Z\\"\\n"}]'
    )


def test_pack_unpack_round_trip_preserves_values(spark):
    values = [*EDGE_CASE_TEXTS, None, "\x00\x1f", "long " * 5_000]
    fields_df = policy_fields(
        spark,
        *((2**60 + i, None, None, "notes", value) for i, value in enumerate(values)),
    )
    unpacked_df = unpack_field_lists(
        pack_field_lists(fields_df, ["characteristics_locator"], "json"), "json"
    )
    assert collect_sorted_rows(unpacked_df, "position", "id", "field_value") == [
        (i + 1, 2**60 + i, value) for i, value in enumerate(values)
    ]


def test_unpack_raises_on_malformed_json(spark):
    # The JSON is intentionally truncated.
    malformed_df = create_df(spark, "json string", [('[{"id":1,',)])
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
        unpack_field_lists(malformed_df, "json").collect()


def test_field_cells_indexes_instances_by_first_field_and_concatenates_repeated_fields(
    household,
):
    assert field_cells(household).first().cells == {
        "policy_discount": "loyal;paperless;",
        "policy_drivers_1_first": "Ana",
        "policy_drivers_1_last": "Ulm;clash",
        "policy_drivers_2_last": "Orr",
        "policy_drivers_3_last": "Vey",
    }


def test_ungrouped_fields_have_no_index_regardless_of_instance(spark):
    ungrouped_rows = [
        (1, None, "D", "note", "a"),
        (3, None, None, "note", "b"),
        (3, None, None, "note", "b"),
    ]
    grouped_rows = [
        (2, "drivers", "D", "note", "c"),
        (4, "drivers", None, "note", "d"),
        (5, "", None, "note", "e"),
    ]
    invalid_rows = [(6, None, None, None, "f"), (7, None, None, "note", None)]
    cells_df = field_cells(
        policy_fields(spark, *ungrouped_rows, *grouped_rows, *invalid_rows)
    )
    assert explain_plan(cells_df).count("Exchange") == 1
    assert cells_df.first().cells == {
        "policy_note": "a;b;b",
        "policy_drivers_1_note": "c",
        "policy_drivers_2_note": "d",
        "policy__1_note": "e",
    }


def test_field_cells_handles_thousands_of_repeated_fields_per_segment(spark):
    fields_df = policy_fields(
        spark, *((i, None, None, f"item{i % 9_000}", str(i)) for i in range(27_000))
    )
    assert field_cells(fields_df).first().cells == {
        f"policy_item{i}": f"{i};{i + 9_000};{i + 18_000}" for i in range(9_000)
    }


def test_column_selection_preserves_instance_indexes_and_rows(spark, household):
    segments_df = create_df(
        spark, SEGMENTS_SCHEMA, [(1, "S", "S", None), (2, None, None, None)]
    )
    selected_columns = ["peril_limit", "policy_drivers_2_last", "policy_drivers_1_last"]
    flattened_df = flatten_fields(segments_df, household, ["n"], selected_columns)
    assert flattened_df.columns == ["n", *selected_columns]
    assert collect_sorted_rows(flattened_df) == [
        (1, None, "Orr", "Ulm;clash"),
        (2, None, None, None),
    ]


def test_columns_are_inferred_from_matching_rows_in_natural_order(spark):
    fields_df = policy_fields(
        spark, *((i, "cars", f"C{i}", "make", "x") for i in range(11))
    )
    flattened_df = flatten_fields(
        create_df(spark, SEGMENTS_SCHEMA, [(1, "S", None, None)]), fields_df, ["n"]
    )
    assert flattened_df.columns == [
        "n",
        *(f"policy_cars_{i}_make" for i in range(1, 12)),
    ]
    assert flatten_fields(
        create_df(spark, SEGMENTS_SCHEMA, [(1, "other", "S", "S")]), fields_df, ["n"]
    ).columns == ["n"]


def test_cells_stay_sparse_until_after_last_join(spark, household, as_on_a_cluster):
    physical_plan = explain_plan(
        flatten_fields(
            create_df(spark, SEGMENTS_SCHEMA, [(1, "S", None, None)]), household, ["n"]
        )
    )
    assert physical_plan.count("array_repeat") == 1 and physical_plan.index(
        "array_repeat"
    ) < physical_plan.index("Join")


def test_flatten_fields_rejects_column_without_level_prefix(spark, household):
    with pytest.raises(ValueError, match="begins with one of"):
        flatten_fields(
            create_df(spark, SEGMENTS_SCHEMA, []), household, ["n"], ["discount"]
        )
