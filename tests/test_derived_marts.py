"""Hand-computed tests for the star schema, renewal features, retention and masking. All PII and secrets are fake."""

import hmac
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from bordereau import cli, read_extract
from bordereau.equivalent_sql import load_sql_statements
from bordereau.functions.dates import DAY_MILLIS
from bordereau.functions.tokens import hmac_sha256
from bordereau.jobs import masking, presets, retention, star_schema
from bordereau.jobs.renewal_features import renewal_feature_table
from bordereau.session import SHUFFLED_HASH_JOIN_SETTINGS, CONCURRENT_WRITER_SETTINGS
from bordereau.sources.extract import read_extract_table
from bordereau.sources.publishing import (
    OutputCheckError,
    publishing,
    read_published,
    write_table,
)
from tests.support.book import (
    CLAIM,
    INSURED_ENTITIES,
    INVOICE,
    POLICY,
    field,
    make_transaction,
    payable,
    make_reserve,
    make_segment,
    timestamp_fields,
    version,
)
from tests.support.compare import (
    assert_matches_sql,
    create_df,
    collect_sorted_rows,
    settings,
)
from tests.support.events import last_stage_operators, logged_plans, iter_operators
from tests.support.extracts import EDGE_CASE_TEXTS, write_extract
from tests.support.stops import stopping_before_marker

YEAR_MILLIS = 365 * DAY_MILLIS


def hmac_token(secret: str, text: str) -> str:
    return hmac.new(secret.encode(), text.encode(), "sha256").hexdigest()


@pytest.mark.parametrize(
    "name", ["ledger_star_schema", "renewal_feature_table", "mart_retention_archive"]
)
def test_jobs_match_sql_with_hot_group_splitting_and_salted_joins(
    spark, awkward_extract, as_on_a_cluster, name
):
    result_df = getattr(presets, name)(spark, awkward_extract)
    assert_matches_sql(
        result_df, load_sql_statements("bordereau.jobs")[name], awkward_extract
    )


def test_facts_join_effective_dimension_version_and_invalid_rerun_is_not_published(
    spark, book, tmp_path
):
    # Segment 2 extends segment 1 unchanged, 3 overlaps and splits it, 4 follows a gap, and 5 was never issued.
    periods = {
        "P1": (0, 10, "North"),
        "P2": (10, 40, " NORTH"),
        "P3": (20, 30, ""),
        "P4": (50, 60, "north"),
    }
    periods["P5"] = (60, 70, "south")
    mart = book(
        policy_exposure_characteristics=[
            {"locator": locator, "entity": "policy", "owner_locator": "P"}
            | timestamp_fields(start=start, end=end)
            for locator, (start, end, _) in periods.items()
        ],
        peril_characteristics=[
            make_segment(
                locator,
                1,
                0,
                1,
                None if locator == "P5" else 0,
                policy_characteristics_locator=locator,
            )
            for locator in periods
        ],
        characteristics_fields=[
            field(i, locator, "territory", period[2])
            for i, (locator, period) in enumerate(periods.items())
        ],
        financial_transaction=[
            make_transaction(i, 2**i, **timestamp_fields(start=start, posted=posted))
            for i, (start, posted) in enumerate(
                [(0, 55), (19, 0), (None, 20), (40, 5), (65, 5), (None, None)]
            )
        ],
    )
    path = str(tmp_path / "star")
    result_df = star_schema.ledger_star_schema(mart, path)
    assert collect_sorted_rows(
        result_df, "valid_from", "valid_to", "territory", "transactions", "amount"
    ) == [
        (None, None, None, 3, 56),
        (0, 20, "north", 2, 3),
        (20, 30, None, 1, 4),
        (30, 40, "north", 0, 0),
        (50, 60, "north", 0, 0),
    ]
    expected_keys = list(
        enumerate(["P@0", "P@0", "P@20", "unknown", "unknown", "unknown"])
    )
    original_with_period_start = star_schema.with_period_start
    with patch.object(
        star_schema,
        "with_period_start",
        lambda *args, **kwargs: original_with_period_start(*args, **kwargs).where(
            "id != 1"
        ),
    ):
        with pytest.raises(
            OutputCheckError, match="5 facts total 61.0000, but 6 ledger lines total 63"
        ):
            star_schema.ledger_star_schema(mart, path)
    assert (
        collect_sorted_rows(
            read_published(spark, path, star_schema.FACTS), "id", "version_key"
        )
        == expected_keys
    )


def test_renewal_features_are_point_in_time_correct(book, tmp_path):
    def make_renewal(locator: str, policy_locator: str, issued_at: int | None) -> dict:
        return {
            "locator": locator,
            "policy_locator": policy_locator,
            "type": "renew",
            "issued_timestamp": issued_at,
        }

    holder_policy = POLICY | {"policyholder_locator": "H"}
    related_policies = [
        holder_policy | {"locator": "Q", "issued_timestamp": YEAR_MILLIS},
        holder_policy | {"locator": "R", "currency": "EUR"},
    ]
    postings = [
        ("P", -1),
        ("P", 0),
        ("Q", YEAR_MILLIS - 1),
        ("P", YEAR_MILLIS),
        ("R", 5),
        ("S", 5),
    ]
    mart = book(
        insurance_policy=[
            holder_policy,
            *related_policies,
            POLICY | {"locator": "S"},
            POLICY | {"locator": "T"},
        ],
        policy_modification=[
            make_renewal(*row)
            for row in [
                ("1", "P", YEAR_MILLIS),
                ("2", "Q", YEAR_MILLIS + 1),
                ("3", "T", YEAR_MILLIS),
            ]
        ]
        + [make_renewal("draft", "P", None)],
        financial_transaction=[
            make_transaction(
                i, 2**i, policy_locator=locator, posted_timestamp=posted_at
            )
            for i, (locator, posted_at) in enumerate(postings)
        ],
        claim_payable=[payable("A", 70, 9), payable("B", -70, YEAR_MILLIS)],
        invoice=[
            INVOICE | {"locator": locator, "id": i, "due_timestamp": 9}
            for i, locator in enumerate("IJK")
        ],
        # I's payment is reversed exactly when the first renewal is issued, J is paid late, and K's retry is on time.
        invoice_payment=[
            {"invoice_locator": locator}
            | timestamp_fields(posted=posted_at, reverse=reversed_at)
            for locator, posted_at, reversed_at in [
                ("I", 9, YEAR_MILLIS),
                ("J", 10, None),
                ("K", 8, 9),
                ("K", 9, None),
            ]
        ],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            renewal_feature_table(mart, str(tmp_path / "features"))
        ) == [
            ("1", "P", "H", "USD", YEAR_MILLIS, 1, 6, 1, 70, 1),
            ("2", "Q", "H", "USD", YEAR_MILLIS + 1, 2, 12, 0, 0, 2),
            ("3", "T", None, "USD", YEAR_MILLIS, 1, 0, 0, 0, 0),
        ]


def test_retention_archives_expired_policies_and_child_rows_unless_on_hold(
    spark, tmp_path
):
    exclusive_sub_claim = {"locator": "S", "loss_reserve_id": 1}
    shared_sub_claim = {"locator": "T", "expense_reserve_id": 2}
    end_timestamps = {
        "P": timestamp_fields(cancellation=9, policy_end=99),
        "held": timestamp_fields(policy_end=9),
        "running": timestamp_fields(policy_end=10),
    }
    extract = write_extract(
        tmp_path / "extract",
        insurance_policy=[
            POLICY | {"locator": locator} | timestamps
            for locator, timestamps in end_timestamps.items()
        ],
        exposure_peril=[
            *INSURED_ENTITIES,
            {"locator": "X", "entity": "other", "owner_locator": "P"},
        ],
        invoice=[
            INVOICE,
            {"locator": "J", "id": 2, "policy_locator": "held", "status": "unpaid"},
        ],
        invoice_payment=[
            {"invoice_locator": locator} for locator in ("I", "I", "J", None)
        ],
        claim=[
            CLAIM | {"sub_claims": [exclusive_sub_claim, shared_sub_claim]},
            {
                "locator": "D",
                "policy_locator": "held",
                "sub_claims": [shared_sub_claim],
            },
        ],
        claim_version=[version(1, "open", 5), version(2, "denied", 4)],
        claim_payable=[payable("A", 1, 0), payable("B", 1, 0, sub_claim_locator="T")],
        reserve_version=[make_reserve(i, i, 1, 0) for i in (1, 2, 3)],
    )
    path = str(tmp_path / "split")
    counts = collect_sorted_rows(
        retention.mart_retention_archive(spark, extract, 10, path)
    )
    assert len(counts) == 13 and [row for row in counts if row[1]] == [
        ("claim", 2, 1, 1),
        ("claim_payable", 2, 1, 1),
        ("claim_version", 2, 0, 2),
        ("exposure_peril", 3, 1, 2),
        ("insurance_policy", 3, 2, 1),
        ("invoice", 2, 1, 1),
        ("invoice_payment", 4, 2, 2),
        ("reserve_version", 3, 2, 1),
    ]
    with stopping_before_marker("*/_PUBLISHED"):
        retention.mart_retention_archive(spark, extract, 0, path)
    assert collect_sorted_rows(read_published(spark, path, retention.HELD)) == [
        ("held", "open claim; unpaid invoice")
    ]
    assert collect_sorted_rows(
        read_extract(spark, f"{path}/archive")["sub_claim"], "locator"
    ) == [("S",), ("T",)]
    with pytest.raises(FileExistsError, match="own input"):
        retention.mart_retention_archive(spark, f"{path}/live", 10, path)


def test_retention_avoids_sorts_with_default_session_config(
    spark, awkward_extract, as_on_a_cluster, tmp_path
):
    conf_overrides = SHUFFLED_HASH_JOIN_SETTINGS | CONCURRENT_WRITER_SETTINGS
    with settings(spark, conf_overrides), logged_plans(
        spark, tmp_path / "events"
    ) as plans:
        for key in conf_overrides:
            spark.conf.unset(key)
        counts_df = presets.mart_retention_archive(spark, awkward_extract)
        assert [spark.conf.get(key, None) for key in conf_overrides] == [None, None]
    write_stages = [
        set(last_stage_operators(plan))
        for plan in plans
        if any("/both-" in node["simpleString"] for node in iter_operators(plan))
    ]
    assert len(write_stages) == 13 and any(
        "ShuffledHashJoin" in stage for stage in write_stages
    )
    assert not any("Sort" in stage for stage in write_stages)
    assert not any(
        "Sort" in node["nodeName"] for plan in plans for node in iter_operators(plan)
    )
    assert_matches_sql(
        counts_df,
        load_sql_statements("bordereau.jobs")["mart_retention_archive"],
        awkward_extract,
    )


def test_retention_keeps_null_foreign_keys_live_and_preserves_duplicates(
    spark, as_on_a_cluster, tmp_path
):
    expired_policy = POLICY | timestamp_fields(policy_end=9)
    transactions = [
        make_transaction(1, 1),
        make_transaction(1, 1),
        make_transaction(2, 1, policy_locator=None),
        make_transaction(3, 1, policy_locator="nowhere"),
    ]
    extract = write_extract(
        tmp_path / "extract",
        insurance_policy=[expired_policy, {}],
        financial_transaction=transactions,
    )
    retention.mart_retention_archive(
        spark, extract, 10, path := str(tmp_path / "split")
    )
    live, archive = (
        read_extract(spark, f"{path}/{subdir}")
        for subdir in (retention.LIVE, retention.ARCHIVE)
    )
    assert collect_sorted_rows(live["financial_transaction"], "id") == [(2,), (3,)]
    assert collect_sorted_rows(archive["financial_transaction"], "id") == [(1,), (1,)]
    assert (
        collect_sorted_rows(live["policy"], "locator") == [(None,)]
        and archive["invoice"].isEmpty()
    )


def test_retention_holds_handle_null_and_duplicate_claim_rows(
    spark, as_on_a_cluster, tmp_path
):
    exclusive_sub_claim = {
        "locator": "S",
        "loss_reserve_id": 1,
        "expense_reserve_id": 1,
    }
    shared_sub_claim = {"locator": "T"}
    sub_claims_by_claim = {
        "closed": [
            exclusive_sub_claim,
            exclusive_sub_claim,
            shared_sub_claim,
            {},
            None,
        ],
        "unknown": [shared_sub_claim, {}],
        "unsaved": None,
        "unnumbered": [],
    }
    claim_versions = [
        ("closed", 1, None),
        *[("closed", 2, "closed")] * 2,
        ("unknown", 3, "closed"),
        ("unknown", 4, None),
    ]
    claim_versions += [("unnumbered", None, "closed"), (None, 5, "open")]
    extract = write_extract(
        tmp_path / "extract",
        insurance_policy=[
            {"locator": locator} | timestamp_fields(policy_end=9)
            for locator in sub_claims_by_claim
        ],
        claim=[
            {"locator": locator, "policy_locator": locator, "sub_claims": sub_claims}
            for locator, sub_claims in sub_claims_by_claim.items()
        ],
        claim_version=[
            version(version_id, status, 0) | {"claim_locator": locator}
            for locator, version_id, status in claim_versions
        ],
        claim_payable=[
            payable("A", 1, 0, sub_claim_locator=locator)
            for locator in ("S", "S", "T", None)
        ],
        reserve_version=[make_reserve(1, reserve_id, 1, 0) for reserve_id in (1, None)],
    )
    counts = collect_sorted_rows(
        retention.mart_retention_archive(
            spark, extract, 10, path := str(tmp_path / "split")
        )
    )
    assert {
        ("claim", 4, 3, 1),
        ("claim_payable", 4, 2, 2),
        ("reserve_version", 2, 1, 1),
    } < set(counts)
    on_hold_df = read_published(spark, path, retention.HELD)
    assert collect_sorted_rows(on_hold_df) == [
        (locator, "open claim") for locator in ("unknown", "unnumbered", "unsaved")
    ]


def test_read_published_with_explicit_schema_triggers_no_spark_job(spark, tmp_path):
    df = create_df(spark, "locator string", [("P",), ("P",), (None,)])
    jvm_context = spark.sparkContext._jsc.sc()
    with publishing(path := str(tmp_path / "output"), "table", df) as staging_dir:
        write_table(df, staging_dir / "table")
    initial_job_count = jvm_context.dagScheduler().numTotalJobs()
    published_df = read_published(spark, path, "table", df.schema)
    assert jvm_context.dagScheduler().numTotalJobs() == initial_job_count
    assert collect_sorted_rows(published_df) == collect_sorted_rows(df)


@pytest.mark.parametrize("secret", ["kéy", "k" * 64, "k" * 65])
def test_tokens_match_standard_hmac_and_query_plans_do_not_leak_secret(spark, secret):
    texts_df = create_df(
        spark, "text string", [(text,) for text in (None, *EDGE_CASE_TEXTS)]
    )
    tokens_df = texts_df.select("text", hmac_sha256(spark, secret)(col("text")))
    assert dict(tokens_df.collect()) == {None: None} | {
        text: hmac_token(secret, text) for text in EDGE_CASE_TEXTS
    }
    plans = tokens_df._jdf.queryExecution().toString()
    assert secret not in plans and "0x" not in plans


def test_masked_copy_preserves_referential_integrity_and_contains_no_pii(
    spark, tmp_path, monkeypatch
):
    field_values = [
        ("driver_lastname", " ØRSTED "),
        ("vin", " "),
        ("notes", "Ørsted?"),
        (None, "Ørsted"),
        ("make", " VW"),
    ]
    extract = write_extract(
        tmp_path / "extract",
        insurance_policy=[POLICY | {"policyholder_locator": "ørsted"}],
        characteristics_fields=[
            field(i, "PS", *name_and_value)
            for i, name_and_value in enumerate(field_values)
        ],
        claim_payable=[
            payable("A", 1, 0, recipient="ørsted", comment="for Ørsted"),
            payable("B", 1, 0, recipient=""),
        ],
    )
    path = tmp_path / "masked"
    secret = "not-a-real-secret"
    expected_token = hmac_token("not-a-real-secret", "ørsted")
    monkeypatch.setenv("BORDEREAU_SECRET", "an earlier one")
    cli.main(["masked_mart_copy", "--extract", extract, "--output", str(path)])
    result_df = masking.masked_mart_copy(spark, extract, secret, str(path))
    expected = {
        "policy:0": expected_token,
        "policy:4": " VW",
        "A": expected_token,
        "P": expected_token,
    }
    assert (
        dict(collect_sorted_rows(result_df.dropna(), "row_key", "masked_value"))
        == expected
        and result_df.count() == 8
    )
    payables_df = read_extract_table(spark, str(path), "claim_payable")
    assert (
        payables_df.schema == read_extract_table(spark, extract, "claim_payable").schema
    )
    assert collect_sorted_rows(payables_df, "comment", "amount") == [(None, 1)] * 2
    output_bytes = b"".join(
        file.read_bytes() for file in path.rglob("*") if file.is_file()
    )
    assert secret.encode() not in output_bytes and b"rsted" not in output_bytes.lower()

    with patch.object(masking, "_masks", return_value={}), pytest.raises(
        OutputCheckError, match="are masked"
    ):
        masking.masked_mart_copy(spark, extract, secret, str(path))
    assert (
        dict(collect_sorted_rows(result_df.dropna(), "row_key", "masked_value"))
        == expected
    )
    assert not list(tmp_path.glob(".masked.versions/staging-*"))
