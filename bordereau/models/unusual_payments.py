"""Explainable outlier scores for ranking claim payments for review.

There are no fraud labels to train on, so scoring is unsupervised: the fewer similar payments, the higher the score.
Each of four features is binned. A bin's score is its surprisal in bits relative to the most common bin,
and the feature scores are summed (Goldstein and Dengel, "Histogram-based outlier score", 2012).
Counting the bins takes one aggregation, regardless of the number of payments.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, log2

from bordereau.functions.dates import DAY_MILLIS
from bordereau.operators.joins import lookup
from bordereau.operators.latest import top_n_per_group
from bordereau.operators.ordered import OrderedGroups, row_number
from bordereau.sources.mart import Mart
from bordereau.sources.scratch import materialize

# Feature name -> SQL for a payment's peer group and its bin within that group. Magnitudes are binned on a log scale.
FEATURES = {
    "amount": (
        "to_json(struct(peril_name, reserve_type))",
        "floor(log2(abs(amount) + 1))",
    ),
    "timing": (
        "'all'",
        "if(days_after_claim < 0, -1, floor(log2(days_after_claim / 7 + 1)))",
    ),
    "recipient": ("to_json(struct(reserve_type))", "floor(log(4, recipient_claims))"),
    "reversal": (
        "'all'",
        "concat_ws(' ', reversal_role, ceil(log2(times_reversed + 1)))",
    ),
}


def unusual_claim_payables(mart: Mart) -> DataFrame:
    """Return all payables by descending outlier `score`, with per-feature scores and the `main_reason`.

    The features are the amount, relative to payments with the same peril and reserve type; the days since the claim
    was created; the number of claims on which the recipient is paid; and the payment's role in reversals.
    `review_rank` is the payable's rank in the review queue for the claim's product.
    """
    payments = _add_feature_scores(_enrich_payables(mart))
    score_cols = [f"{feature}_score" for feature in FEATURES]
    score_structs = ", ".join(
        f"struct({feature}_score AS bits, '{feature}' AS trait)" for feature in FEATURES
    )
    scored = payments.selectExpr("*", f"{' + '.join(score_cols)} AS score").withColumn(
        "descending", -col("score")
    )
    return (
        OrderedGroups.of(scored, ["product_name"], ["descending", "payable_locator"])
        .scan(review_rank=row_number())
        .to_frame()
        .orderBy("descending", "payable_locator")
        .selectExpr(
            "product_name",
            "review_rank",
            "payable_locator",
            "claim_locator",
            "peril_name",
            "reserve_type",
            "amount",
            "days_after_claim",
            "recipient",
            "recipient_claims",
            "reversal_role",
            "times_reversed",
            *score_cols,
            "score",
            f"if(score > 0, greatest({score_structs}).trait, NULL) AS main_reason",
        )
    )


def _add_feature_scores(payments: DataFrame) -> DataFrame:
    """Add a `<feature>_score` column for each feature."""
    bin_exprs = [
        f"struct({peers_sql} AS peers, string({bin_sql}) AS band) AS {feature}_band"
        for feature, (peers_sql, bin_sql) in FEATURES.items()
    ]
    payments = materialize(payments.selectExpr("*", *bin_exprs), "payments")
    stack_args = ", ".join(f"'{feature}', {feature}_band" for feature in FEATURES)
    max_bin_count = F.max("count").over(Window.partitionBy("trait", "band.peers"))
    bin_scores = (
        payments.selectExpr(f"stack({len(FEATURES)}, {stack_args}) AS (trait, band)")
        .groupBy("trait", "band")
        .count()
        .select("trait", "band", log2(max_bin_count / col("count")).alias("bits"))
        .transform(materialize, "band-scores")
    )
    for feature in FEATURES:
        scores = bin_scores.where(f"trait = '{feature}'").selectExpr(
            f"band AS {feature}_band", f"bits AS {feature}_score"
        )
        payments = lookup(payments, scores, f"{feature}_band")
    return payments


def _enrich_payables(mart: Mart) -> DataFrame:
    """Return one row per payable with the input columns for its features. Unknown values are null."""
    payables = mart["claim_payable"]
    # Sub-claim locators may be duplicated, in which case the payable is assigned to the oldest matching claim.
    oldest_first = ["claim_created_timestamp", "claim_locator", "peril_locator"]
    claims = (
        top_n_per_group(mart.claim_lines(), ["sub_claim_locator"], oldest_first, 1)
        .select("sub_claim_locator", "claim_product_name", *oldest_first)
        .transform(
            lookup,
            mart.keyed("peril", "name AS peril_name"),
            "peril_locator",
            "left",
            "claim_locator",
        )
    )
    reversals = payables.groupBy(col("reversed_locator").alias("locator")).agg(
        count("*").alias("times_reversed")
    )
    originals = payables.selectExpr(
        "locator AS reversed_locator",
        "amount AS undone",
        "reversed_locator IS NOT NULL AS undoes_reversal",
    )
    reversal_role_sql = """
        CASE WHEN reversed_locator IS NULL THEN if(amount < 0, 'recovery', 'payment')
             WHEN undoes_reversal IS NULL THEN 'reversal of nothing'
             WHEN amount IS DISTINCT FROM -undone THEN 'reversal of another amount'
             WHEN undoes_reversal THEN 'reversal of a reversal'
             ELSE 'reversal' END
    """
    with_claims = lookup(
        payables, claims, "sub_claim_locator", "left", spread_by="locator"
    )
    recipient_counts = with_claims.groupBy("recipient").agg(
        countDistinct("claim_locator").alias("recipient_claims")
    )
    return (
        with_claims.join(reversals, "locator", "left")
        .transform(lookup, originals, "reversed_locator", "left", spread_by="locator")
        .transform(lookup, recipient_counts, "recipient", "left", spread_by="locator")
        .selectExpr(
            "claim_product_name AS product_name",
            "locator AS payable_locator",
            "claim_locator",
            "peril_name",
            "reserve_type",
            "amount",
            f"floor((created_timestamp - claim_created_timestamp) / {DAY_MILLIS}) AS days_after_claim",
            "recipient",
            "recipient_claims",
            f"{reversal_role_sql} AS reversal_role",
            "coalesce(times_reversed, 0) AS times_reversed",
        )
    )
