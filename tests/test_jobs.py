"""Tests for batch job output, rerun behaviour and recovery from interruptions."""

import csv
import io
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bordereau import read_extract, read_tables, to_epoch_millis
from bordereau.equivalent_sql import load_sql_statements
from bordereau.jobs import exports, presets
from bordereau.jobs.field_files import field_json_unpack, write_field_lists
from bordereau.jobs.ledger_archive import ledger_incremental_export, read_ledger_archive
from bordereau.jobs.load import PARENT_LINKS, mart_load
from bordereau.jobs.segment_history import segment_history_upsert
from bordereau.jobs.statements import publish_commission_statements
from bordereau.operators.fields import collapse_field_columns
from bordereau.plans.coverage import ALL_POLICIES_COLUMNS, ON_RISK_COLUMNS
from bordereau.sample_parameters import EXPORT_END, EXPORT_START, PRODUCT
from bordereau.sources.csv_files import is_complete
from bordereau.sources.files import IncompleteOutputError
from bordereau.sources.schemas import SchemaError
from tests.support.book import (
    field,
    make_transaction,
    make_segment,
    timestamp_fields,
    upper_segments,
)
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.events import logged_plans, count_scans, iter_operators
from tests.support.extracts import supplied, write_extract, write_table
from tests.support.stops import stopping_before_marker

SQL = load_sql_statements("bordereau.jobs")
MAY = to_epoch_millis("2022-05-01")
JUNE = to_epoch_millis("2022-06-01")


def list_data_files(folder):
    return set(folder.rglob("part-*")) - set(folder.glob(".*.versions/*/part-*"))


def read_csv_records(folder):
    """Return an export's records, sorted, each as a list of (column name, value) pairs in column order."""
    readers = (
        csv.reader(io.StringIO(file.read_bytes().decode(), newline=""))
        for file in list_data_files(folder)
    )
    return sorted(
        list(zip(header, record, strict=True))
        for header, *records in readers
        for record in records
    )


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("rows", ["supplied", "awkward", "empty"])
def test_job_output_matches_equivalent_sql(
    spark, awkward_extract, empty_extract, name, rows
):
    folder = {
        "supplied": supplied("sf0.01"),
        "awkward": awkward_extract,
        "empty": empty_extract,
    }[rows]
    assert_matches_sql(getattr(presets, name)(spark, folder), SQL[name], folder)


def with_policy_fields(book, fields):
    """Build a mart with coverage in May and the given (group, instance, name, value) fields on its policy segment."""
    return book(
        policy_exposure_characteristics=[
            row | timestamp_fields(start=MAY, end=JUNE) for row in upper_segments()
        ],
        peril_characteristics=[make_segment("A", "12.5", MAY, JUNE, issued=None)],
        characteristics_fields=[
            field(n, "PS", name, value, parent_name=group, parent_locator=instance)
            for n, (group, instance, name, value) in enumerate(fields)
        ],
    )


def test_export_round_trips_policy_with_2501_drivers(book, tmp_path):
    fields = [
        ("drivers", f"D{n}", name, f"{name}{n}")
        for n in range(1, 2502)
        for name in "abcd"
    ]
    (record,) = exports.export_on_risk(
        with_policy_fields(book, fields), "auto", MAY, str(tmp_path)
    ).collect()
    assert list(record.asDict().items())[len(ON_RISK_COLUMNS) :] == [
        (f"policy_drivers_{n}_{name}", f"{name}{n}")
        for n in range(1, 2502)
        for name in "abcd"
    ]


def test_export_supports_duplicate_headers_and_column_selection(book, tmp_path, caplog):
    mart = with_policy_fields(
        book, [(None, None, name, name.upper()) for name in ("id", "id_2", "other")]
    )
    export_df = exports.export_all_policies(
        mart, "auto", MAY, JUNE, str(tmp_path), columns=["policy_id", "policy_id_2"]
    )
    assert collect_sorted_rows(
        export_df, "policy_id", "policy_id_3", "policy_id_2"
    ) == [("P", "ID", "ID_2")]
    assert collapse_field_columns(
        export_df, ALL_POLICIES_COLUMNS
    ).first().field_cells == ["policy_id=ID", "policy_id_2=ID_2"]
    assert all(
        ",policy_id,policy_id_2\n" in file.read_text()
        for file in list_data_files(tmp_path)
    )
    assert "repeats some headings" in caplog.text


def test_export_writes_standard_csv_with_one_column_per_field(book, tmp_path):
    # Synthetic fields whose names and values exercise CSV edge cases.
    fields = [(None, None, "note", 'two\n"lines", '), (None, None, "Note", "")]
    fields += [("drivers", None, "last.name", " Ørn ")]
    exports.export_on_risk(with_policy_fields(book, fields), "auto", MAY, str(tmp_path))
    (record,) = (
        row
        for file in list_data_files(tmp_path)
        for row in csv.DictReader(io.StringIO(file.read_text("utf-8")))
    )
    assert (record["premium"], record["issued_date"], record["coverage_start"]) == (
        "12.5000",
        "",
        "20220501",
    )
    assert list(record.items())[len(ON_RISK_COLUMNS) :] == [
        ("policy_Note", ""),
        ("policy_drivers_1_last.name", " Ørn "),
        ("policy_note", 'two\n"lines", '),
    ]


def test_export_rerun_overwrites_previous_output(mart_of, tmp_path):
    transactions = [
        {"id": n, "policy_locator": "P", "posted_timestamp": n} for n in range(4)
    ]
    mart = mart_of(
        insurance_policy=[{"locator": "P"}], financial_transaction=transactions
    )
    exports.export_financial_transactions(mart, 0, 3, str(tmp_path))
    assert collect_sorted_rows(
        exports.export_financial_transactions(mart, 2, 9, str(tmp_path)), "id"
    ) == [(2,), (3,)]


def test_rerun_resumes_interrupted_batch_and_rewrites_completed_batch(spark, tmp_path):
    folder = supplied("sf0.001")
    output_dir = tmp_path / "not" / "yet"
    incomplete_path = output_dir / f"financial_txns_{EXPORT_START}-{EXPORT_END}.csv"

    def run_batch(product=PRODUCT):
        return exports.export_report_batch(
            read_extract(spark, folder),
            product,
            EXPORT_START,
            EXPORT_END,
            str(output_dir),
        )

    def interrupt_and_list_completed_files(product):
        with stopping_before_marker("*/.financial_txns_*/_*"):
            run_batch(product)
        assert not incomplete_path.exists() and not is_complete(
            spark, str(incomplete_path)
        )
        return list_data_files(output_dir) - list_data_files(incomplete_path)

    other_product_files = interrupt_and_list_completed_files("homeowners")
    completed_files = interrupt_and_list_completed_files(PRODUCT)
    assert not completed_files & other_product_files
    assert_matches_sql(run_batch(), SQL["export_report_batch"], folder)
    assert completed_files < list_data_files(output_dir)
    run_batch()
    assert not completed_files & list_data_files(output_dir)


def test_batch_shares_scans_and_matches_standalone_coverage_exports(
    spark, awkward_extract, as_on_a_cluster, tmp_path
):
    mart = read_extract(spark, awkward_extract)
    batch_dir = tmp_path / "batch"
    with logged_plans(spark, tmp_path / "events") as plans:
        exports.export_report_batch(
            mart, PRODUCT, EXPORT_START, EXPORT_END, str(batch_dir)
        )
    assert count_scans(plans, "/characteristics_fields.parquet") == 1
    assert count_scans(plans, "/peril_characteristics.parquet") == 4
    assert count_scans(plans, "/exposure_peril.parquet") == 2

    exports.export_on_risk(mart, PRODUCT, EXPORT_START, str(tmp_path / "on_risk"))
    exports.export_all_policies(
        mart, PRODUCT, EXPORT_START, EXPORT_END, str(tmp_path / "all_policies")
    )
    for report in ("on_risk", "all_policies"):
        assert (
            read_csv_records(*batch_dir.glob(f"{report}_*"))
            == read_csv_records(tmp_path / report)
            != []
        )


@pytest.mark.parametrize("stopped", [False, True])
def test_batch_coverage_exports_have_independent_rows_and_columns(
    book, tmp_path, stopped
):
    # A has no modification, so it is only in on_risk. B starts later. C is in both, and its modification is duplicated.
    mart = book(
        peril_characteristics=[
            make_segment("A", 1, 0, 10, policy_modification_locator=None),
            make_segment("B", 2, 7, 10),
            make_segment("C", 3, 0, 10),
            make_segment(None, 4, 0, 10, policy_modification_locator=None),
        ],
        policy_modification=[{"locator": "M"}] * 2,
        characteristics_fields=[
            field(n, name, name.lower(), name) for n, name in enumerate("ABCCD")
        ]
        + [field(5, "C", "blank", None), field(6, "C", None, "nameless")],
    )
    if stopped:
        with stopping_before_marker("*/.all_policies_*/_*"):
            exports.export_report_batch(mart, "auto", 5, 9, str(tmp_path))
    existing_files = list_data_files(tmp_path)
    exports.export_report_batch(mart, "auto", 5, 9, str(tmp_path))
    assert existing_files < list_data_files(tmp_path)

    on_risk, all_policies = (
        read_csv_records(*tmp_path.glob(f"{report}_*"))
        for report in ("on_risk", "all_policies")
    )
    assert [dict(record[len(ON_RISK_COLUMNS) :]) for record in on_risk] == [
        {"peril_a": a, "peril_c": c} for a, c in [("A", ""), ("", "C;C"), ("", "")]
    ]
    assert [dict(record[len(ALL_POLICIES_COLUMNS) :]) for record in all_policies] == [
        {"peril_b": b, "peril_c": c}
        for b, c in [("B", ""), ("B", ""), ("", "C;C"), ("", "C;C")]
    ]


def test_load_quarantines_with_reasons_preserves_extra_columns_and_overwrites_previous_load(
    spark, tmp_path
):
    def run_load(transactions):
        folder = write_extract(
            tmp_path / f"extract-{len(transactions)}",
            financial_transaction=transactions,
            customer=[{"c_custkey": 4}],
        )
        path = f"{folder}/financial_transaction.parquet"
        pq.write_table(
            pq.read_table(path).append_column(
                "memo", pa.array(["kept"] * len(transactions))
            ),
            path,
        )
        return mart_load(
            read_extract(spark, folder), output_dir, with_policyholders=True
        )

    output_dir = str(tmp_path / "mart")
    inverted_interval = {"start_timestamp": 2, "end_timestamp": 1}
    with stopping_before_marker("*/finished_*"):
        run_load(
            [
                {"id": 1, "policy_locator": "nowhere"},
                {"id": 2, "policy_locator": "P"} | inverted_interval,
                {"id": 3} | inverted_interval,
            ],
        )
    with pytest.raises(IncompleteOutputError):
        read_tables(spark, output_dir)
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/quarantine/financial_transaction"),
        "id",
        "quarantine_reason",
    ) == [
        (2, "end_timestamp precedes start_timestamp"),
        (3, "policy_locator is null; end_timestamp precedes start_timestamp"),
    ]

    assert ("financial_transaction", 1, 1, 0) in collect_sorted_rows(
        run_load([{"id": 9, "policy_locator": "P"}])
    )
    assert collect_sorted_rows(
        read_tables(spark, output_dir)["financial_transaction"], "id", "memo"
    ) == [(9, "kept")]
    assert collect_sorted_rows(read_tables(spark, output_dir)["policyholder"]) == [
        ("4",)
    ]
    assert spark.read.parquet(
        f"{output_dir}/quarantine/financial_transaction"
    ).isEmpty()


def test_load_scans_each_table_once_and_sorts_only_for_layout(
    spark, awkward_extract, tmp_path
):
    with logged_plans(spark, tmp_path / "events") as plans:
        counts_df = mart_load(
            read_extract(spark, awkward_extract), str(tmp_path / "mart")
        )
    assert count_scans(plans, ".parquet") == len(PARENT_LINKS)
    operators = [node["nodeName"] for plan in plans for node in iter_operators(plan)]
    assert operators.count("Sort") == operators.count("Exchange") == 4
    loaded_mart = read_tables(spark, str(tmp_path / "mart"))
    for table, _, rows_loaded, rows_quarantined in collect_sorted_rows(counts_df):
        assert loaded_mart[table].count() == rows_loaded
        assert (
            pq.read_table(tmp_path / "mart" / "quarantine" / table).num_rows
            == rows_quarantined
        )


def test_load_preserves_duplicates_and_nulls_and_cleans_up_interrupted_loads(
    spark, mart_of, tmp_path
):
    mart = mart_of(
        financial_transaction=[
            make_transaction(1, 1),
            make_transaction(1, 1),
            make_transaction(2, 1, policy_locator=None, posted_timestamp=MAY),
        ],
        invoice_payment=[
            {"invoice_locator": locator} for locator in ("I", "I", "", None, None)
        ],
        peril_characteristics=[make_segment("A", 1, 10, 0)],
    )
    for table in ("financial_transaction", "invoice_payment"):
        with stopping_before_marker(f"*/quarantine/.{table}.output"):
            mart_load(mart, str(tmp_path))
    assert [
        row for row in collect_sorted_rows(mart_load(mart, str(tmp_path))) if row[1]
    ] == [
        ("financial_transaction", 3, 2, 1),
        ("invoice_payment", 5, 3, 2),
        ("peril_characteristics", 1, 0, 1),
    ]

    loaded_mart = read_tables(spark, str(tmp_path))
    assert collect_sorted_rows(loaded_mart["financial_transaction"], "id") == [
        (1,),
        (1,),
    ]
    assert collect_sorted_rows(loaded_mart["invoice_payment"]) == [
        (locator, None, None) for locator in ("", "I", "I")
    ]
    assert loaded_mart["peril_characteristics"].isEmpty()
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/invoice_payment")
    assert (
        collect_sorted_rows(quarantined_df)
        == [(None, None, None, "invoice_locator is null")] * 2
    )
    assert [folder.name for folder in tmp_path.rglob("*=*")] == [
        "posted_month_utc=__HIVE_DEFAULT_PARTITION__"
    ]


def test_loaded_ledger_is_sorted_by_timestamp_within_each_file(mart_of, tmp_path):
    transactions = [
        {"id": n, "policy_locator": "P", "posted_timestamp": ts}
        for n, ts in enumerate([JUNE + 1, MAY, JUNE])
    ]
    mart_load(mart_of(financial_transaction=transactions), str(tmp_path))
    files = sorted(list_data_files(tmp_path / "financial_transaction"))
    assert [pq.read_table(file)["id"].to_pylist() for file in files] == [[1], [2, 0]]


def test_load_writes_nothing_if_any_table_fails_schema_validation(spark, tmp_path):
    folder = write_extract(tmp_path / "extract")
    pq.write_table(pa.table({"id": [1.5]}), f"{folder}/claim_version.parquet")
    with pytest.raises(SchemaError, match="id is double"):
        mart_load(read_extract(spark, folder), str(tmp_path / "mart"))
    assert not (tmp_path / "mart").exists()


def test_load_rejects_overwriting_its_input(spark, mart_of, tmp_path):
    mart_load(
        mart_of(financial_transaction=[{"id": 1, "policy_locator": "P"}]), str(tmp_path)
    )
    with pytest.raises(FileExistsError, match="own input"):
        mart_load(read_tables(spark, str(tmp_path)), f"{tmp_path}/")
    assert collect_sorted_rows(
        read_tables(spark, str(tmp_path))["financial_transaction"], "id"
    ) == [(1,)]


def test_field_lists_round_trip_through_json_files(spark, awkward_extract, tmp_path):
    mart = read_extract(spark, awkward_extract)
    write_field_lists(mart, str(tmp_path))
    columns = ("entity", "id", "characteristics_locator", "field_name", "field_value")
    expected_df = mart.custom_fields().where(
        "NOT is_group AND characteristics_locator IS NOT NULL"
    )
    assert collect_sorted_rows(
        field_json_unpack(spark, str(tmp_path)), *columns
    ) == collect_sorted_rows(expected_df, *columns)


def test_republishing_one_month_overwrites_only_that_month(mart_of, tmp_path):
    def publish(amounts, month=None):
        mart = mart_of(
            insurance_policy=[{"locator": "P"}],
            invoice=[
                {
                    "locator": str(paid_ts),
                    "id": paid_ts,
                    "status": "paid",
                    "updated_timestamp": paid_ts,
                }
                for paid_ts in amounts
            ],
            financial_transaction=[
                {
                    "id": paid_ts,
                    "policy_locator": "P",
                    "invoice_locator": str(paid_ts),
                    "type": "commission",
                    "amount": Decimal(-amount),
                }
                for paid_ts, amount in amounts.items()
            ],
        )
        return collect_sorted_rows(
            publish_commission_statements(mart, str(tmp_path), month),
            "month",
            "commission",
            "year_to_date",
        )

    assert publish({MAY: 10, JUNE: 20}) == [("2022-05", 10, 10), ("2022-06", 20, 30)]
    assert publish({MAY: 11, JUNE: 25}, "2022-06") == [
        ("2022-05", 10, 10),
        ("2022-06", 25, 36),
    ]
    assert publish({MAY: 11}, "2022-06") == [("2022-05", 10, 10)]
    assert publish({JUNE: 5}) == [("2022-06", 5, 5)]


def test_archive_writes_transactions_exactly_once_despite_late_data_interruptions_and_reruns(
    spark, mart_of, tmp_path
):
    transactions = [
        {"id": 10 * n - 20, "posted_timestamp": ts}
        for n, ts in enumerate([MAY, JUNE, MAY, None, JUNE, MAY])
    ]
    marts_by_size = {
        size: mart_of(financial_transaction=transactions[:size]) for size in (2, 4, 6)
    }
    archive_dir = str(tmp_path)

    ledger_incremental_export(marts_by_size[2], archive_dir)
    initial_files = list_data_files(tmp_path)
    with stopping_before_marker("*/finished_*"):
        ledger_incremental_export(marts_by_size[4], archive_dir)
    assert read_ledger_archive(spark, archive_dir).count() == 2

    totals = collect_sorted_rows(
        ledger_incremental_export(marts_by_size[6], archive_dir),
        "posted_month",
        "transactions",
    )
    assert totals == [("2022-05", 3), ("2022-06", 2), ("unknown", 1)]
    archived_df = read_ledger_archive(spark, archive_dir).drop("posted_month")
    assert collect_sorted_rows(archived_df) == collect_sorted_rows(
        marts_by_size[6]["financial_transaction"]
    )
    all_files = list_data_files(tmp_path)
    for size in (6, 2):
        ledger_incremental_export(marts_by_size[size], archive_dir, runs=3)
    assert initial_files < all_files == list_data_files(tmp_path)


def test_archive_rejects_timezone_change_after_first_run(mart_of, tmp_path):
    mart = mart_of(financial_transaction=[{"id": 1, "posted_timestamp": MAY}])
    ledger_incremental_export(mart, str(tmp_path))
    with pytest.raises(ValueError, match="was built with tz=-07:00"):
        ledger_incremental_export(mart, str(tmp_path), tz="UTC")


def test_upsert_applies_only_complete_batches_once_and_in_order(spark, tmp_path):
    landing_dir = tmp_path / "inbox"

    def write_batch(cutoff, complete=True, **replaced_timestamps):
        rows = [
            {"locator": locator, "replaced_timestamp": ts}
            for locator, ts in replaced_timestamps.items()
        ]
        write_table(
            landing_dir / f"cut={cutoff}" / "rows.parquet",
            "peril_characteristics",
            rows,
        )
        if complete:
            (landing_dir / f"cut={cutoff}" / "_SUCCESS").touch()

    def run_upsert():
        history_df = segment_history_upsert(
            spark, str(landing_dir), str(tmp_path / "table")
        )
        return collect_sorted_rows(
            history_df, "locator", "replaced_timestamp", "first_cut", "last_cut"
        )

    write_batch(9, a=None, b=5)
    write_batch(20, a=15, c=None)
    write_batch(30, complete=False, b=None)
    write_batch(100, c=99)
    with stopping_before_marker("*/batches_20_20"):
        run_upsert()
    assert run_upsert() == [("a", 15, 9, 20), ("b", 5, 9, 9), ("c", None, 20, 20)]
    write_batch(30, b=None)
    write_batch(10, a=1, stale=1)
    assert (
        run_upsert()
        == run_upsert()
        == [("a", 15, 9, 20), ("b", None, 9, 30), ("c", 99, 20, 100)]
    )
