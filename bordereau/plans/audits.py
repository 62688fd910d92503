"""Data quality audits: referential integrity, duplicate postings and claims, reconciliation and sampling."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from bordereau.functions.dates import DEFAULT_ZONE, local_date
from bordereau.functions.money import TOTAL, total_or_zero
from bordereau.functions.validity import is_issued_and_current
from bordereau.operators.joins import balanced_lookup, lookup, salted_lookup
from bordereau.operators.ordered import min_block_rows
from bordereau.operators.sampling import stratified_sample
from bordereau.plans.claims import latest_incident_timestamps
from bordereau.sources.mart import Mart
from bordereau.sources.schemas import MART_SCHEMAS
from bordereau.sources.scratch import materialize

AUDITED_TABLES = (
    "peril_characteristics",
    "financial_transaction",
    "policy_modification",
    "invoice",
    "invoice_payment",
    "claim",
    "claim_version",
    "claim_payable",
)

# Salt at most this many of the largest duplicate groups. Any other group holds under 0.1% of the ledger.
_MAX_SALTED_SETS = 1_000


def reference_audit(mart: Mart) -> DataFrame:
    """Count the null and dangling references in each foreign key column: the rows an inner join would drop."""
    foreign_keys = defaultdict(list)
    for table in AUDITED_TABLES:
        for column in MART_SCHEMAS[table].names:
            if column.endswith("_locator"):
                target = (
                    table
                    if column == "reversed_locator"
                    else column.removesuffix("_locator")
                )
                foreign_keys[target].append((table, column))
    return reduce(
        DataFrame.union,
        (
            _audit_foreign_keys(mart, target, keys)
            for target, keys in foreign_keys.items()
        ),
    )


def segment_consistency_audit(mart: Mart) -> DataFrame:
    """Return current, issued peril segments inconsistent with their exposure or policy segment, one row per finding.

    `on_risk` requires all three levels to be current and in force, while the premium reports check only the peril
    level. These segments explain the difference. Dangling foreign keys are reported by `reference_audit`.
    """
    checks = {
        "peril belongs to another exposure": "peril_owner != exposure_owner",
        "policy segment belongs to another policy": "policy_owner != policy_locator",
    }
    segments = mart["peril_characteristics"]
    perils = mart.keyed("peril", "exposure_locator AS peril_owner")
    df = lookup(
        segments.where(is_issued_and_current()),
        perils,
        "peril_locator",
        "left",
        spread_by="locator",
    )
    for level in ("exposure", "policy"):
        time_exprs = (
            f"{event}_timestamp AS {level}_{event}"
            for event in ("start", "end", "replaced")
        )
        parents = mart.keyed(
            f"{level}_characteristics", f"{level}_locator AS {level}_owner", *time_exprs
        )
        df = balanced_lookup(
            df,
            parents,
            f"{level}_characteristics_locator",
            "locator",
            "left",
            like=segments,
        )
        checks[f"{level} segment is replaced"] = f"{level}_replaced IS NOT NULL"
        checks[f"starts before {level} segment"] = f"start_timestamp < {level}_start"
        checks[f"ends after {level} segment"] = f"end_timestamp > {level}_end"
    return df.selectExpr(
        "locator AS peril_characteristics_locator",
        "policy_locator",
        "premium",
        _explode_findings_sql(checks),
    )


def payment_exceptions(mart: Mart) -> DataFrame:
    """Return invoices whose status conflicts with their unreversed payments, one row per finding to reconcile.

    Payment rows are deduplicated by invoice and posted time. A payment counts as reversed if any of its rows is
    reversed.
    """
    payment_counts = (
        mart["invoice_payment"]
        .where("invoice_locator IS NOT NULL")
        .groupBy("invoice_locator", "posted_timestamp")
        .agg(count("reverse_timestamp").alias("reversals"))
        .where("reversals = 0")
        .groupBy("invoice_locator")
        .agg(count("*").alias("payments"))
    )
    checks = {
        "paid without a payment": "status = 'paid' AND settlement_type = 'payment' AND payments = 0",
        "payment on an invoice not marked paid": "is_known AND status IS DISTINCT FROM 'paid' AND payments > 0",
        "payment on an unknown invoice": "is_known IS NULL",
        "paid more than once": "is_known AND payments > 1",
    }
    return (
        mart.keyed(
            "invoice", "policy_locator", "status", "settlement_type", "true AS is_known"
        )
        .join(payment_counts, "invoice_locator", "full")
        .fillna({"payments": 0})
        .selectExpr(
            "invoice_locator",
            "policy_locator",
            "status",
            "payments",
            _explode_findings_sql(checks),
        )
    )


def duplicate_postings(mart: Mart) -> DataFrame:
    """Return ledger lines that match a line with a lower id on every other column, with the number of copies.

    Candidates are found by counting 64-bit row hashes and are then compared on the full row, so a hash
    collision adds a little work but does not affect the result.
    """
    content_cols = [
        column
        for column in MART_SCHEMAS["financial_transaction"].names
        if column != "id"
    ]
    lines = mart["financial_transaction"].withColumn(
        "fingerprint", xxhash64(*content_cols)
    )
    duplicate_hashes = materialize(
        lines.groupBy("fingerprint").count().where("count > 1"), "repeated-fingerprints"
    )
    large_groups = duplicate_hashes.where(
        col("count") > min_block_rows(mart.spark)
    ).orderBy(desc("count"))
    hot_keys = [row.fingerprint for row in large_groups.take(_MAX_SALTED_SETS)]
    candidates = (
        salted_lookup(
            lines, duplicate_hashes, ["fingerprint"], hot_keys, "id", "left_semi"
        )
        .select("id", "fingerprint", struct(*content_cols).alias("line"))
        .transform(materialize, "suspect-postings")
    )
    groups = candidates.groupBy("fingerprint", "line").agg(
        F.min("id").alias("original_id"), count("*").alias("copies")
    )
    return (
        salted_lookup(candidates, groups, ["fingerprint", "line"], hot_keys, "id")
        .where("id != original_id")
        .select(
            "id",
            "original_id",
            "line.policy_locator",
            "line.type",
            "line.amount",
            "copies",
        )
    )


def duplicate_claims(mart: Mart, tz: str = DEFAULT_ZONE) -> DataFrame:
    """The undiscarded claims that repeat an earlier one on the same peril, for an incident of the same day.

    One loss that is reported twice risks being paid twice. Each repeat names only the first of the `claims` on its
    peril and day, so the answer is never longer than the list of sub-claims.
    """
    loss_keys = ["peril_locator", "incident_day"]
    claimed_perils = (
        mart.claim_lines()
        .where("discarded = false AND peril_locator IS NOT NULL")
        .transform(
            lookup,
            latest_incident_timestamps(mart).where("incident_timestamp IS NOT NULL"),
            "claim_locator",
        )
        .withColumn("incident_day", local_date("incident_timestamp", tz))
        .selectExpr(
            "claim_locator",
            "policy_locator",
            *loss_keys,
            "claim_created_timestamp AS created",
        )
        .distinct()
        .transform(materialize, "claimed-perils")
    )
    groups = claimed_perils.groupBy(*loss_keys).agg(
        expr(
            "min(struct(created IS NULL, created, claim_locator)).claim_locator AS first_claim_locator"
        ),
        count("*").alias("claims"),
    )
    duplicates = lookup(claimed_perils, groups.where("claims > 1"), loss_keys).where(
        "claim_locator != first_claim_locator"
    )
    return duplicates.drop("created")


def premium_reconciliation(mart: Mart) -> DataFrame:
    """Return perils whose ledger premium differs from the premium on their current, issued segments.

    Amounts that cannot be matched to a peril are grouped into one row with a null peril, so the differences sum
    to the overall difference.
    """
    posted_premiums = (
        mart["financial_transaction"]
        .where("type = 'premium'")
        .groupBy(col("peril_characteristics_locator").alias("locator"))
        .agg(F.sum("amount").alias("posted"))
    )
    return (
        mart["peril_characteristics"]
        .select(
            "locator",
            "peril_locator",
            when(is_issued_and_current(), col("premium")).alias("written"),
        )
        .join(posted_premiums, "locator", "full")
        .groupBy("peril_locator")
        .agg(
            total_or_zero("written").alias("written_premium"),
            total_or_zero("posted").alias("ledger_premium"),
        )
        .withColumn(
            "difference", expr(f"CAST(ledger_premium - written_premium AS {TOTAL})")
        )
        .where("difference != 0")
    )


def ledger_audit_sample(mart: Mart, size: int = 200, seed: int = 0) -> DataFrame:
    """Draw a reproducible stratified sample of `size` ledger lines per type, each with its sampling `weight`."""
    lines = mart["financial_transaction"].select(
        "id", "type", "policy_locator", "amount", "posted_timestamp"
    )
    sample = stratified_sample(lines, "type", "id", size, seed)
    return sample.withColumn(
        "weight", col("stratum_rows") / least("stratum_rows", lit(size))
    )


def _explode_findings_sql(checks: dict[str, str]) -> str:
    """Build a SQL expression that explodes a row into one `finding` per condition it matches."""
    finding_exprs = ", ".join(
        f"if({condition}, '{finding}', NULL)" for finding, condition in checks.items()
    )
    return f"explode(array_compact(array({finding_exprs}))) AS finding"


def _audit_foreign_keys(
    mart: Mart, target: str, foreign_keys: list[tuple[str, str]]
) -> DataFrame:
    """Audit the (table, column) foreign keys that reference the `target` table.

    Primary and foreign key values are unioned and counted per locator in one aggregation. This avoids a join, and
    partial aggregation reduces a hot key to one row per task.
    """
    references = [
        mart[table].selectExpr(column, str(i))
        for i, (table, column) in enumerate(foreign_keys)
    ]
    locator_counts = (
        reduce(
            DataFrame.union,
            references,
            mart[target].selectExpr("locator", "-1 AS link"),
        )
        .groupBy("locator")
        .agg(
            expr("locator IS NOT NULL AND min(link) >= 0 AS dangles"),
            *(
                expr(f"count_if(link = {i}) AS uses_{i}")
                for i in range(len(foreign_keys))
            ),
        )
    )
    finding_exprs = ", ".join(
        f"""struct(
            '{table}' AS table_name,
            '{column}' AS column_name,
            coalesce(sum(uses_{i}), 0) AS total_rows,
            coalesce(sum(uses_{i}) FILTER (WHERE locator IS NULL), 0) AS null_rows,
            coalesce(sum(uses_{i}) FILTER (WHERE dangles), 0) AS dangling_rows,
            count_if(dangles AND uses_{i} > 0) AS dangling_keys)"""
        for i, (table, column) in enumerate(foreign_keys)
    )
    return locator_counts.selectExpr(f"array({finding_exprs}) AS findings").selectExpr(
        "inline(findings)"
    )
