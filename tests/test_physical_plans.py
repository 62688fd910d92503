"""Check that, with auto-broadcast disabled, report plans avoid operators that fail on a large, skewed mart."""

import inspect
import re

import pytest

from bordereau import read_extract
from bordereau.operators.fields import field_cells
from bordereau.plans import coverage, presets
from bordereau.sample_parameters import AS_OF, PRODUCT
from tests.support.compare import explain_plan, settings
from tests.support.extracts import supplied

REPORTS = dict(
    inspect.getmembers(
        presets, lambda member: getattr(member, "__module__", "") == presets.__name__
    )
)

# These reports end in a global aggregate, where each task sends one row to a single final task.
GLOBAL_AGGREGATE_REPORTS = {
    "policy_count",
    "policyholder_count",
    "approx_ledger_heavy_hitters",
    "reference_audit",
}
# This report broadcasts a single invoice.
BROADCAST_REPORTS = {"invoice_premium_transactions"}


@pytest.fixture
def plan(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "5000",
        },
    ):
        yield lambda name: explain_plan(REPORTS[name](spark, supplied("sf0.001")))


@pytest.mark.parametrize("name", REPORTS)
def test_report_avoids_cross_joins_python_udfs_and_single_partition_bottlenecks(
    plan, name
):
    physical_plan = plan(name)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", physical_plan
    )
    assert ("SinglePartition" in physical_plan) == (name in GLOBAL_AGGREGATE_REPORTS)
    assert ("BroadcastExchange" in physical_plan) == (name in BROADCAST_REPORTS)
    # AQE can split a skewed partition only if both sides of the join read directly from a shuffle.
    assert physical_plan.count(
        "Exchange hashpartitioning(xxhash64("
    ) == 2 * physical_plan.count("SortMergeJoin [xxhash64(")


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("financial_transactions", "LessThan(posted_timestamp,1671692400000)"),
        ("gwp_by_product", "GreaterThanOrEqual(issued_timestamp,1669100400000)"),
        ("policy_grace_periods", "EqualTo(locator,POL-007d24d1a9)"),
        ("invoice_premium_transactions", "EqualTo(invoice_locator,INV-ce3ae1f5ea)"),
    ],
)
def test_filters_are_pushed_down(plan, name, pushed):
    assert pushed in plan(name)


def test_coverage_pushes_down_filters_and_joins_policy_once(spark, plan):
    mart = read_extract(spark, supplied("sf0.001"))
    physical_plan = explain_plan(
        coverage.cover_at(
            mart, PRODUCT, AS_OF, "UTC", coverage.find_hot_segment_keys(mart)
        )
    )
    assert (
        f"GreaterThan(end_timestamp,{AS_OF})" in physical_plan
        and f"EqualTo(product_name,{PRODUCT})" in physical_plan
    )
    assert (
        physical_plan.count("peril_characteristics.parquet")
        == physical_plan.count("insurance_policy.parquet")
        == 1
    )


@pytest.mark.parametrize("name", ["on_risk", "all_policies"])
def test_field_lists_use_materialized_coverage_and_join_without_reshuffling(plan, name):
    physical_plan = plan(name)
    assert not re.search(
        "peril_characteristics.parquet|insurance_policy.parquet", physical_plan
    )
    assert not re.search(r"Exchange .*\n.*ObjectHashAggregate", physical_plan)
    assert physical_plan.count("Exchange hashpartitioning") == 9


def test_field_cells_scans_plain_and_grouped_fields_once_across_levels(spark, plan):
    fields = read_extract(spark, supplied("sf0.001")).custom_fields()
    physical_plan = explain_plan(
        field_cells(
            fields, ["policy_channel", "peril_limit", "exposure_lienholders_1_lender"]
        )
    )
    assert physical_plan.count("characteristics_fields.parquet") == 2 and re.search(
        r"WindowGroupLimit .*Partial", physical_plan
    )
    assert (
        "In(field_name, [channel,lienholders_1_lender,limit])" in physical_plan
        and "EqualTo(parent_name,lienh" in physical_plan
    )


def test_unused_columns_are_pruned(plan):
    scanned_columns = {
        tuple(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan("gwp_by_product"))
    }
    assert scanned_columns == {
        ("policy_locator", "premium", "issued_timestamp", "replaced_timestamp"),
        ("locator", "product_name"),
    }


@pytest.mark.parametrize("name", ["policy_status", "claim_reserves", "largest_claims"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    ["payable_commissions", "unearned_premium_rollforward", "approx_active_policies"],
)
def test_ledger_is_scanned_once(plan, name):
    assert plan(name).count("financial_transaction.parquet") == 1


@pytest.mark.parametrize("name", ["payable_commissions", "paid_financial_transactions"])
def test_large_ledger_is_bloom_filtered_by_period_invoices_before_shuffle(
    spark, plan, name
):
    with settings(
        spark,
        {
            "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
        },
    ):
        assert re.search(
            r"Filter .*might_contain.*\(invoice_locator#\d+, 42\)", plan(name)
        )
