"""Model tests for holdout accuracy, absence of data leakage and valid output on edge cases."""

import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from bordereau import Mart, read_extract
from bordereau.functions.dates import DAY_MILLIS, YEAR_MILLIS
from bordereau.models import predictions, presets, relativities
from bordereau.models.experience import attributes_at_inception
from bordereau.models.glm import fit_factor_model
from bordereau.models.unusual_payments import unusual_claim_payables
from bordereau.sample_parameters import (
    HISTORY,
    MIDDLE_OF_2022,
    START_OF_2022,
    START_OF_2023,
)
from tests.support.book import field, timestamp_fields
from tests.support.compare import (
    assert_matches_sql,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
)
from tests.support.extracts import supplied, write_extract

EXPERIENCE_SQL = f"""
    SELECT pol.locator AS policy_locator, product_name, policy_start_timestamp,
           sum(least(end_timestamp, {HISTORY.end}) - start_timestamp) / {YEAR_MILLIS} AS exposure_years,
           (SELECT count(*) FROM claim WHERE policy_locator = pol.locator AND NOT discarded) AS claims
    FROM insurance_policy pol
    JOIN exposure_peril item ON item.entity = 'exposure' AND item.owner_locator = pol.locator
    JOIN policy_exposure_characteristics seg ON seg.entity = 'exposure' AND seg.owner_locator = item.locator
    WHERE issued_timestamp IS NOT NULL AND replaced_timestamp IS NULL
      AND start_timestamp < end_timestamp AND start_timestamp < {HISTORY.end}
    GROUP BY pol.locator, product_name, policy_start_timestamp
"""
# Maps each model to its prediction column and the SQL for the remaining columns of its holdout set.
HOLDOUT_QUERIES = {
    "claim_frequency_model": (
        "expected_claims",
        f"""SELECT policy_locator, exposure_years, claims FROM ({EXPERIENCE_SQL})
            WHERE ifnull(policy_start_timestamp >= {MIDDLE_OF_2022}, true)""",
    ),
    "claim_severity_model": (
        "expected_paid",
        f"""SELECT subs.locator AS claim_locator, sum(amount)::DECIMAL(28,4) AS net_paid
            FROM (SELECT *, unnest(sub_claims) AS sub FROM claim) subs
            JOIN claim_payable ON sub_claim_locator = sub.locator
            WHERE NOT discarded AND subs.created_timestamp BETWEEN {MIDDLE_OF_2022} AND {START_OF_2023} - 1
            GROUP BY ALL HAVING net_paid > 0""",
    ),
    "lapse_model": (
        "lapse_probability",
        f"""SELECT locator AS policy_locator, EXISTS (
                SELECT 1 FROM policy_modification change
                WHERE change.policy_locator = pol.locator AND type = 'lapse' AND change.issued_timestamp IS NOT NULL
                  AND effective_timestamp - policy_start_timestamp < {YEAR_MILLIS}) AS lapsed
            FROM insurance_policy pol
            WHERE issued_timestamp IS NOT NULL
              AND policy_start_timestamp BETWEEN {START_OF_2022} AND {MIDDLE_OF_2022} - 1""",
    ),
}
RATING_CELLS_SQL = f"""
    WITH places AS (
        SELECT owner_locator AS policy_locator,
               first(nullif(lower(trim(field_value, ' ')), '') ORDER BY id) AS territory
        FROM characteristics_fields field
        JOIN policy_exposure_characteristics seg ON seg.entity = 'policy' AND seg.locator = characteristics_locator
        WHERE field.entity = 'policy' AND field_name = 'territory'
        GROUP BY ALL)
    SELECT product_name, territory, sum(exposure_years) AS exposure_years, sum(claims)::BIGINT AS claims
    FROM ({EXPERIENCE_SQL}) LEFT JOIN places USING (policy_locator)
    GROUP BY ALL
"""


@pytest.fixture(params=["sparse", "awkward", "empty"])
def extract(request, awkward_extract, empty_extract):
    return {
        "sparse": supplied("sf0.001"),
        "awkward": awkward_extract,
        "empty": empty_extract,
    }[request.param]


def poisson_deviance(actual, expected):
    return 2 * np.sum(
        actual * np.log(np.maximum(actual, 1) / expected) - (actual - expected)
    )


@pytest.mark.parametrize("name", HOLDOUT_QUERIES)
def test_every_holdout_row_has_valid_prediction(spark, extract, name):
    prediction_col, sql = HOLDOUT_QUERIES[name]
    scored_df = getattr(presets, name)(spark, extract)
    assert_matches_sql(scored_df.drop(prediction_col), sql, extract)
    assert all(
        0 < value < (1 if name == "lapse_model" else math.inf)
        for (value,) in collect_sorted_rows(scored_df, prediction_col)
    )


def test_frequency_model_outperforms_flat_rate_baseline(spark):
    scored_pdf = presets.claim_frequency_model(spark, supplied("sf0.1")).toPandas()
    train_pdf = (
        connect_duckdb(supplied("sf0.1"))
        .sql(EXPERIENCE_SQL)
        .filter(f"policy_start_timestamp < {MIDDLE_OF_2022}")
        .df()
    )
    baseline = (
        scored_pdf.exposure_years
        * train_pdf.claims.sum()
        / train_pdf.exposure_years.sum()
    )
    assert poisson_deviance(
        scored_pdf.claims, scored_pdf.expected_claims
    ) <= 0.97 * poisson_deviance(scored_pdf.claims, baseline)


def test_severity_model_ranks_claims_and_approximates_total_paid(spark):
    scored_pdf = presets.claim_severity_model(spark, supplied("sf0.1")).toPandas()
    actual = scored_pdf.net_paid.astype(float)
    assert actual.rank().corr(scored_pdf.expected_paid.rank()) >= 0.25
    assert scored_pdf.expected_paid.sum() == pytest.approx(actual.sum(), rel=0.3)


def test_lapse_model_meets_auc_threshold_and_is_calibrated(spark):
    scored_pdf = presets.lapse_model(spark, supplied("sf0.1")).toPandas()
    num_lapsed = scored_pdf.lapsed.sum()
    num_retained = (~scored_pdf.lapsed).sum()
    auc = (
        scored_pdf.lapse_probability.rank()[scored_pdf.lapsed].mean()
        - (num_lapsed + 1) / 2
    ) / num_retained
    assert auc >= 0.68
    assert scored_pdf.lapse_probability.mean() == pytest.approx(
        scored_pdf.lapsed.mean(), abs=0.04
    )


def assert_same_predictions(model, mart, train_cutoff, **table_overrides):
    modified_mart = Mart(
        mart.spark, lambda table: table_overrides.get(table, mart[table]), "changed"
    )
    before, after = (
        collect_sorted_rows(model(source, train_cutoff, HISTORY.end))
        for source in (mart, modified_mart)
    )
    assert [row[:-1] for row in before] != [row[:-1] for row in after]
    assert {row[0]: row[-1] for row in after} == pytest.approx(
        {row[0]: row[-1] for row in before}
    )


def test_holdout_claims_do_not_leak_into_frequency_model(spark):
    mart = read_extract(spark, supplied("sf0.01"))
    holdout_df = mart.keyed(
        "policy", where=col("policy_start_timestamp") >= MIDDLE_OF_2022
    )
    claims_df = mart["claim"].join(holdout_df, "policy_locator", "left_anti")
    assert_same_predictions(
        predictions.claim_frequency_model, mart, MIDDLE_OF_2022, claim=claims_df
    )


def test_holdout_lapses_do_not_leak_into_lapse_model(spark):
    mart = read_extract(spark, supplied("sf0.01"))
    holdout_df = mart.keyed(
        "policy", where=col("policy_start_timestamp") >= START_OF_2022
    )
    modifications_df = mart["policy_modification"].join(
        holdout_df, "policy_locator", "left_anti"
    )
    assert_same_predictions(
        predictions.lapse_model,
        mart,
        START_OF_2022,
        policy_modification=modifications_df,
    )


def test_holdout_payments_do_not_leak_into_severity_model(spark):
    mart = read_extract(spark, supplied("sf0.01"))
    factors = mart.claim_lines().groupBy("sub_claim_locator")
    factors = factors.agg(
        expr(f"if(min(claim_created_timestamp) >= {MIDDLE_OF_2022}, 9, 1) AS factor")
    )
    payables_df = (
        mart["claim_payable"]
        .join(factors, "sub_claim_locator")
        .withColumn("amount", expr("amount * factor"))
    )
    assert_same_predictions(
        predictions.claim_severity_model,
        mart,
        MIDDLE_OF_2022,
        claim_payable=payables_df,
    )


def test_inception_attributes_use_only_earliest_segments(mart_of):
    segment_starts = {"first": 1, "twin": 1, "later": 2, "undated": None}
    fields = [
        ("later", "tier", "A"),
        ("undated", "tier", "B"),
        ("twin", "channel", " Agent "),
        ("first", "channel", ""),
    ]
    mart = mart_of(
        policy_exposure_characteristics=[
            {
                "locator": locator,
                "entity": "policy",
                "owner_locator": "P",
                "start_timestamp": ts,
            }
            for locator, ts in segment_starts.items()
        ],
        characteristics_fields=[
            {
                "id": n,
                "entity": "policy",
                "characteristics_locator": locator,
                "is_group": False,
            }
            | {"field_name": name, "field_value": value}
            for n, (locator, name, value) in enumerate(fields)
        ],
    )
    assert collect_sorted_rows(attributes_at_inception(mart, ["channel", "tier"])) == [
        ("P", ["channel=agent", "tier"])
    ]


@pytest.mark.parametrize("family", ["poisson", "gamma", "binomial"])
def test_factor_model_recovers_known_effects_and_handles_unseen_levels(spark, family):
    effects = {
        (f"zone={zone}", f"age={age}"): 0.1 * zone * age
        for zone in (1, 2, 4)
        for age in (1, 3)
    }
    means = {
        levels: value / (1 + value) if family == "binomial" else value
        for levels, value in effects.items()
    }
    cells_df = create_df(
        spark,
        "levels array<string>, outcome double",
        [(list(key), 1e6 * mean) for key, mean in means.items()],
    )
    model = fit_factor_model(cells_df, family, col("outcome"), lit(1e6))
    predicted = {
        tuple(row.levels): row.prediction for row in model.predict(cells_df).collect()
    }
    assert predicted == pytest.approx(means, rel=1e-3)
    factors = dict(model.factors.collect())
    assert factors["age=3"] / factors["age=1"] == pytest.approx(3, rel=1e-3)
    unseen_prediction = (
        model.predict(create_df(spark, "levels array<string>", [(["zone=9"],)]))
        .first()
        .prediction
    )
    assert min(means.values()) < unseen_prediction < max(means.values())


@pytest.mark.parametrize("family", ["poisson", "gamma"])
def test_factor_model_is_stable_on_skewed_outcomes(spark, family):
    rows = [
        ([f"zone={n % 7}", f"age={n % 11}"], 0.005 if n else 1e7) for n in range(77)
    ]
    cells_df = create_df(spark, "levels array<string>, outcome double", rows)
    predicted = (
        fit_factor_model(cells_df, family, col("outcome"), lit(1))
        .predict(cells_df)
        .collect()
    )
    assert all(0 < row.prediction < 2e7 for row in predicted)
    assert max(predicted, key=lambda row: row.prediction).outcome == 1e7


def test_factor_model_fits_separate_rates_for_6000_levels(spark):
    zones_df = spark.range(6000).selectExpr(
        "array('zone=' || id) AS levels", "if(id % 2 = 0, 0.02D, 0.2D) AS rate"
    )
    scored_pdf = (
        fit_factor_model(zones_df, "poisson", 1e5 * col("rate"), lit(1e5))
        .predict(zones_df)
        .toPandas()
    )
    assert len(scored_pdf) == 6000 and np.allclose(
        scored_pdf.prediction, scored_pdf.rate, rtol=0.02
    )


def assert_balanced(spark, folder):
    relativities_df = presets.rating_relativities(spark, folder)
    assert_matches_sql(
        relativities_df.select(relativities_df.columns[:4]), RATING_CELLS_SQL, folder
    )
    cells_pdf = relativities_df.toPandas()
    assert np.allclose(
        cells_pdf.fitted_claims,
        cells_pdf.exposure_years
        * cells_pdf.product_factor
        * cells_pdf.territory_factor,
    )
    for dimension, factor in (
        ("product_name", "product_factor"),
        ("territory", "territory_factor"),
    ):
        for _, group in cells_pdf.groupby(dimension, dropna=False):
            assert group[factor].nunique() == 1 and group[factor].iloc[0] >= 0
            assert group.fitted_claims.sum() == pytest.approx(
                group.claims.sum(), rel=0.001, abs=0.05
            )


def test_relativities_balance_on_full_extract(spark):
    assert_balanced(spark, supplied("sf0.1"))


def test_relativities_balance_on_over_10000_products_with_territory_skew(
    spark, tmp_path, as_on_a_cluster
):
    rng, policy_ids = random.Random(1), range(33_000)
    segments = [
        (f"{prefix}S{n}", entity, f"{prefix}{n}")
        for prefix, entity in zip("PE", ("policy", "exposure"))
        for n in policy_ids
    ]
    folder = write_extract(
        tmp_path,
        insurance_policy=[
            {"locator": f"P{n}", "product_name": str(n // 3)}
            | timestamp_fields(issued=0)
            for n in policy_ids
        ],
        exposure_peril=[
            {"locator": f"E{n}", "entity": "exposure", "owner_locator": f"P{n}"}
            for n in policy_ids
        ],
        policy_exposure_characteristics=[
            dict(zip(("locator", "entity", "owner_locator"), row))
            | timestamp_fields(start=0, end=YEAR_MILLIS)
            for row in segments
        ],
        characteristics_fields=[
            field(n, f"PS{n}", "territory", str(n % 3 and rng.randrange(50)))
            for n in policy_ids
        ],
        claim=[
            {
                "locator": f"C{n}",
                "policy_locator": f"P{rng.choice(policy_ids)}",
                "discarded": False,
            }
            for n in policy_ids
        ],
    )
    assert_balanced(spark, folder)


def test_relativities_balance_on_edge_case_extracts(spark, extract):
    assert_balanced(spark, extract)


def test_relativities_need_few_iterations_on_slowly_converging_data(
    spark, awkward_extract
):
    assert relativities.rating_relativities(
        read_extract(spark, awkward_extract), HISTORY.end, max_passes=15
    ).collect()


def test_every_payment_is_ranked_once_by_descending_score(
    spark, extract, as_on_a_cluster
):
    ranked = presets.unusual_claim_payables(spark, extract).collect()
    payables = (
        connect_duckdb(extract).sql("SELECT locator FROM claim_payable").fetchall()
    )
    assert sorted((row.payable_locator,) for row in ranked) == sorted(payables)
    assert all(
        higher.score >= lower.score >= 0 for higher, lower in zip(ranked, ranked[1:])
    )
    for product in {row.product_name for row in ranked}:
        ranks = [row.review_rank for row in ranked if row.product_name == product]
        assert ranks == list(range(1, len(ranks) + 1))


def test_injected_anomalies_rank_highest_with_expected_reasons(mart_of):
    rng = random.Random(1)

    def make_payment(n, **overrides):
        defaults = {
            "amount": Decimal(rng.randrange(300, 900)),
            "created_timestamp": rng.randrange(8, 45) * DAY_MILLIS,
        }
        return (
            {
                "locator": f"usual-{n}",
                "sub_claim_locator": f"S{n}",
                "recipient": f"garage-{n % 5}",
            }
            | defaults
            | overrides
        )

    # Synthetic anomalies. Each locator names the feature expected to flag that payment.
    anomalies = [
        make_payment(0, locator="amount", amount=Decimal(250_000)),
        make_payment(1, locator="timing", created_timestamp=-3 * DAY_MILLIS),
        make_payment(2, locator="recipient", recipient="stranger"),
        make_payment(3, locator="reversal", reversed_locator="nothing"),
    ]
    mart = mart_of(
        claim=[
            {
                "locator": f"C{n}",
                "created_timestamp": 0,
                "sub_claims": [{"locator": f"S{n}"}],
            }
            for n in range(400)
        ],
        claim_payable=[make_payment(n) for n in range(400)] + anomalies,
    )
    top_ranked = collect_sorted_rows(
        unusual_claim_payables(mart).where("review_rank <= 4"),
        "payable_locator",
        "main_reason",
    )
    assert top_ranked == [
        (reason, reason) for reason in ("amount", "recipient", "reversal", "timing")
    ]
