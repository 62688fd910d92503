"""Test cross-report invariants, output sort order, and the error bounds of approximate reports."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bordereau import read_extract
from bordereau.plans import coverage, ledger, presets
from bordereau.sample_parameters import AS_OF, PERIOD_END, PRODUCT
from tests.support.compare import connect_duckdb, collect_sorted_rows
from tests.support.extracts import supplied


def grand_total(report_df, column):
    return report_df.agg(F.sum(column)).first()[0]


@pytest.fixture(params=["supplied", "awkward", "empty"])
def extract(request, awkward_extract, empty_extract):
    return {
        "supplied": supplied("sf0.1"),
        "awkward": awkward_extract,
        "empty": empty_extract,
    }[request.param]


@pytest.mark.parametrize(
    "name, columns",
    [
        ("on_risk", ["policy_id"]),
        ("unearned_premium", ["policy_locator"]),
        ("claims_as_of", ["created_timestamp"]),
        ("written_premium", ["locator"]),
        ("field_group_summary", ["policy_characteristics_locator", "parent_locator"]),
    ],
)
def test_report_is_sorted(spark, name, columns):
    sort_keys = [
        [row[column] or "" for column in columns]
        for row in getattr(presets, name)(spark, supplied("sf0.01")).collect()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "name, locator, hidden_order",
    [
        ("invoices_as_of", "locator", "SELECT locator, id FROM invoice"),
        (
            "claim_payables",
            "payable_id",
            "SELECT locator, ifnull(created_timestamp, 0) FROM claim_payable",
        ),
    ],
)
def test_report_is_sorted_by_column_not_in_output(
    spark, awkward_extract, name, locator, hidden_order
):
    sort_key_by_locator = dict(
        connect_duckdb(awkward_extract).sql(hidden_order).fetchall()
    )
    sort_keys = [
        sort_key_by_locator[row[locator]]
        for row in getattr(presets, name)(spark, awkward_extract).collect()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_written_premium_totals_match_across_groupings(spark, awkward_extract):
    by_product_df = presets.gwp_by_product(spark, awkward_extract)
    by_policy_df = presets.gwp_by_policy(spark, awkward_extract)
    assert grand_total(by_product_df, "gross_written_premium") == grand_total(
        by_policy_df, "gross_written_premium"
    )
    by_depth_df = (
        presets.gwp_rollup(spark, awkward_extract)
        .groupBy("depth")
        .sum("segments", "gross_written_premium")
    )
    assert len(set(collect_sorted_rows(by_depth_df.drop("depth")))) == 1


def test_financial_impact_reconciles_with_ledger(spark, awkward_extract):
    mart = read_extract(spark, awkward_extract)
    impact_df = ledger.transaction_financial_impact(mart, PRODUCT, AS_OF, PERIOD_END)
    transactions_df = ledger.financial_transactions(mart, AS_OF, PERIOD_END).where(
        col("product_name") == PRODUCT
    )
    assert grand_total(impact_df, "total_amount") == grand_total(
        transactions_df, "amount"
    )


def test_on_risk_is_subset_of_all_policies_at_same_timestamp(spark):
    mart = read_extract(spark, supplied("sf0.001"))
    common_columns = (
        "policy_id",
        "peril_locator",
        "premium",
        "coverage_start",
        "policy_fields",
        "peril_fields",
    )
    in_force = set(
        collect_sorted_rows(coverage.on_risk(mart, PRODUCT, AS_OF), *common_columns)
    )
    assert in_force and in_force <= set(
        collect_sorted_rows(
            coverage.all_policies(mart, PRODUCT, AS_OF, AS_OF), *common_columns
        )
    )


def test_approx_distinct_counts_are_within_five_percent(spark, extract):
    exact_sql = """
        SELECT period, count(*), count(DISTINCT policy_locator), count(DISTINCT invoice_locator)
        FROM (SELECT *, strftime(epoch_ms(posted_timestamp - 25200000), '%Y-%m') AS month,
                     unnest([month, month[:4], 'all']) AS period
              FROM financial_transaction WHERE posted_timestamp IS NOT NULL)
        GROUP BY period ORDER BY period
    """
    estimates = collect_sorted_rows(presets.approx_active_policies(spark, extract))
    for estimate, expected in zip(
        estimates, connect_duckdb(extract).sql(exact_sql).fetchall(), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_premiums_within_rank_tolerance(spark, extract):
    exact_sql = """
        SELECT product_name, currency, cover.name, list(premium ORDER BY premium)
        FROM peril_characteristics seg
        JOIN insurance_policy pol ON pol.locator = policy_locator
        JOIN exposure_peril cover ON cover.entity = 'peril' AND cover.locator = peril_locator
        WHERE seg.issued_timestamp IS NOT NULL AND replaced_timestamp IS NULL AND premium IS NOT NULL
        GROUP BY ALL ORDER BY ALL NULLS FIRST
    """
    estimates = collect_sorted_rows(presets.approx_premium_quantiles(spark, extract))
    for estimate, (*group_key, premiums) in zip(
        estimates, connect_duckdb(extract).sql(exact_sql).fetchall(), strict=True
    ):
        group_size = len(premiums)
        assert estimate[:4] == (*group_key, group_size)
        for premium, quantile in zip(estimate[4:], (0.5, 0.9, 0.99)):
            ranks = range(
                bisect_left(premiums, premium) + 1, bisect_right(premiums, premium) + 1
            )
            assert any(
                abs(rank - quantile * group_size) <= 0.001 * group_size + 1
                for rank in ranks
            )


def test_heavy_hitters_include_frequent_values_and_exclude_rare_values(spark, extract):
    heavy_hitters = presets.approx_ledger_heavy_hitters(spark, extract).collect()
    for column in ("policy_locator", "commission_recipient"):
        exact_sql = f"SELECT {column}, count(*) FROM financial_transaction WHERE {column} IS NOT NULL GROUP BY ALL"
        counts = dict(connect_duckdb(extract).sql(exact_sql).fetchall())
        non_null_count, estimates = sum(counts.values()), [
            row for row in heavy_hitters if row.column_name == column
        ]
        assert {
            value for value, count in counts.items() if count >= 0.01 * non_null_count
        } <= {row.value for row in estimates}
        for row in estimates:
            assert (
                row.total_rows == non_null_count
                and counts[row.value] >= 0.005 * non_null_count
            )
            assert row.estimated_rows == pytest.approx(
                counts[row.value], abs=0.005 * non_null_count
            )


def test_audit_sample_is_ledger_subset_with_weights_summing_to_row_count(
    spark, extract
):
    sample = presets.ledger_audit_sample(spark, extract).collect()
    transactions = connect_duckdb(extract).sql(
        "SELECT id, type, policy_locator, amount, posted_timestamp FROM financial_transaction"
    )
    sampled_transactions = {row[:5] for row in sample}
    assert len(sampled_transactions) == len(sample) and sampled_transactions <= set(
        transactions.fetchall()
    )
    assert sum(row.weight for row in sample) == pytest.approx(len(transactions))
