"""Test that streaming results match batch results regardless of micro-batch boundaries, row order and restarts."""

import os
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bordereau import read_extract
from bordereau.equivalent_sql import load_sql_statements
from bordereau.sample_parameters import AS_OF, HISTORY
from bordereau.sources.extract import stream_extract_table
from bordereau.streaming import payments, presets, status, totals
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.extracts import supplied, write_table
from tests.support.stops import stopping_before_marker

SQL = load_sql_statements("bordereau.streaming")

# Preset name -> (source tables, job factory taking the mart, an output directory and the source streams).
JOBS = {
    "stream_ledger_daily_totals": (
        ["financial_transaction"],
        lambda mart, output_dir, stream_df: totals.ledger_daily_totals(
            stream_df, mart, output_dir
        ),
    ),
    "stream_written_premium": (
        ["peril_characteristics"],
        lambda mart, output_dir, stream_df: totals.written_premium(
            stream_df, mart, output_dir
        ),
    ),
    "stream_claim_status": (
        ["claim_version"],
        lambda mart, output_dir, stream_df: status.claim_status(stream_df, output_dir),
    ),
    "stream_policy_status": (
        ["policy_modification"],
        lambda mart, output_dir, stream_df: status.policy_status(
            stream_df, mart, AS_OF, output_dir
        ),
    ),
    "stream_payment_dedup": (
        ["invoice_payment"],
        lambda mart, output_dir, stream_df: payments.payment_dedup(
            stream_df, output_dir
        ),
    ),
    "stream_invoice_payment_match": (
        ["invoice", "invoice_payment"],
        lambda mart, output_dir, *streams: payments.invoice_payment_match(
            *streams, output_dir, HISTORY.end
        ),
    ),
}
# Column holding the accepted row count for each job that quarantines invalid rows.
ACCEPTED_COUNT_COLUMNS = {
    "stream_ledger_daily_totals": "transactions",
    "stream_payment_dedup": "deliveries",
}


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("rows", ["supplied", "empty"])
def test_streaming_preset_matches_equivalent_sql(spark, empty_extract, name, rows):
    extract_dir = supplied("sf0.01") if rows == "supplied" else empty_extract
    assert_matches_sql(
        getattr(presets, name)(spark, extract_dir), SQL[name], extract_dir
    )


@pytest.mark.parametrize("name", SQL)
def test_result_matches_sql_after_out_of_order_input_crash_and_replay(
    spark, awkward_extract, tmp_path, name
):
    tables, build_job = JOBS[name]
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    rows_by_table = {
        table: pq.read_table(Path(awkward_extract, f"{table}.parquet")).to_pylist()
        for table in tables
    }
    for table in tables:
        random.Random(name).shuffle(rows_by_table[table])

    def write_batch_and_rebuild_job(batch_index):
        for table in tables:
            file = input_dir / f"{table}.parquet" / f"{batch_index}.parquet"
            write_table(file, table, rows_by_table[table][batch_index::3])
            # Backdate each file's modification time to years before that of the previous file.
            os.utime(file, (0, 10**9 - batch_index * 10**8))
        streams = (
            stream_extract_table(spark, str(input_dir), table) for table in tables
        )
        return build_job(
            read_extract(spark, awkward_extract), str(output_dir), *streams
        )

    write_batch_and_rebuild_job(0).catch_up()
    # Simulate a crash between the upsert and the checkpoint commit, so Spark replays the batch.
    shutil.rmtree(output_dir / "checkpoint" / "commits")
    with stopping_before_marker("*/batches_1_1"):
        write_batch_and_rebuild_job(1).catch_up()
    job = write_batch_and_rebuild_job(2)
    assert_matches_sql(job.catch_up(), SQL[name], awkward_extract)

    if name in ACCEPTED_COUNT_COLUMNS:
        accepted_count = sum(
            count
            for (count,) in collect_sorted_rows(
                job.read(), ACCEPTED_COUNT_COLUMNS[name]
            )
        )
        assert (
            job.quarantined().count()
            == len(rows_by_table[tables[0]]) - accepted_count
            > 0
        )
    else:
        assert job.quarantined().isEmpty()


@pytest.fixture
def deliver_versions(spark, tmp_path):
    """Return a function that streams a claim's versions, one per micro-batch, and returns the stored version count."""

    def deliver(*version_ids):
        for version_id in version_ids:
            file = tmp_path / "claim_version.parquet" / f"{version_id}.parquet"
            write_table(
                file, "claim_version", [{"id": version_id, "claim_locator": "C"}]
            )
        versions_df = stream_extract_table(
            spark, str(tmp_path), "claim_version", max_bytes_per_batch=1
        )
        return (
            status.claim_status(versions_df, str(tmp_path / "output"))
            .catch_up()
            .first()
            .versions
        )

    return deliver


@pytest.mark.parametrize("batches", [1, 2])
def test_missing_checkpoint_fails_instead_of_dropping_rows(
    deliver_versions, tmp_path, batches
):
    assert deliver_versions(*range(batches)) == batches
    shutil.rmtree(tmp_path / "output" / "checkpoint")
    for version_id in (8, 9):
        with pytest.raises(RuntimeError, match="behind its table"):
            deliver_versions(version_id)


def test_stale_checkpoint_fails_stream(deliver_versions, tmp_path):
    checkpoint_dir = tmp_path / "output" / "checkpoint"
    backup_dir = tmp_path / "backup"
    deliver_versions(1)
    shutil.copytree(checkpoint_dir, backup_dir)
    assert deliver_versions(2, 3) == 3
    shutil.rmtree(checkpoint_dir)
    shutil.copytree(backup_dir, checkpoint_dir)
    with pytest.raises(StreamingQueryException, match="behind its table"):
        deliver_versions()


def test_missing_sink_table_fails_instead_of_resetting_counts(
    deliver_versions, tmp_path
):
    deliver_versions(1)
    shutil.rmtree(tmp_path / "output" / "table")
    with pytest.raises(StreamingQueryException, match="ahead of its table"):
        deliver_versions(2)


def test_resume_rejects_changed_as_of_or_timezone(spark, empty_extract, tmp_path):
    mart = read_extract(spark, empty_extract)

    def build_policy_status_job(as_of):
        modifications_df = stream_extract_table(
            spark, empty_extract, "policy_modification"
        )
        return status.policy_status(
            modifications_df, mart, as_of, str(tmp_path / "statuses")
        )

    def build_daily_totals_job(tz):
        transactions_df = stream_extract_table(
            spark, empty_extract, "financial_transaction"
        )
        return totals.ledger_daily_totals(
            transactions_df, mart, str(tmp_path / "totals"), tz
        )

    for build_job, original, changed in (
        (build_policy_status_job, AS_OF, AS_OF + 1),
        (build_daily_totals_job, "America/Denver", "-07:00"),
    ):
        build_job(original).catch_up()
        with pytest.raises(ValueError, match=f"was built with .*{original}"):
            build_job(changed).catch_up()


def test_running_stream_matches_payment_to_late_arriving_invoice(spark, tmp_path):
    def write_input_file(table, name, rows):
        write_table(tmp_path / "arriving.parquet", table, rows)
        (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
        (tmp_path / "arriving.parquet").rename(
            tmp_path / f"{table}.parquet" / f"{name}.parquet"
        )

    write_input_file("invoice", "none", [])
    write_input_file(
        "invoice_payment", "early", [{"invoice_locator": "I", "posted_timestamp": 7}]
    )
    streams = (
        stream_extract_table(spark, str(tmp_path), table)
        for table in ("invoice", "invoice_payment")
    )
    job = payments.invoice_payment_match(*streams, str(tmp_path / "output"))
    query = job.start()
    try:
        query.processAllAvailable()
        assert job.read().isEmpty()
        write_input_file(
            "invoice",
            "late",
            [
                {"locator": locator, "id": i, "due_timestamp": 6}
                for i, locator in enumerate("IJ")
            ],
        )
        query.processAllAvailable()
        assert collect_sorted_rows(job.read(), "invoice_locator", "state") == [
            ("I", "paid late"),
            ("J", "overdue"),
        ]
    finally:
        query.stop()
