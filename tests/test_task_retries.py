"""Test that results are unchanged when tasks fail after emitting their rows and are retried, as on executor loss."""

import pytest
from pyspark import TaskContext

from bordereau import Mart, read_extract
from bordereau.equivalent_sql import load_sql_statements
from bordereau.jobs import exports, ledger_archive, load
from bordereau.plans import claims, ledger
from bordereau.sample_parameters import EXPORT_END, EXPORT_START
from tests.support.compare import assert_matches_sql

SQL = load_sql_statements()

# Retry-sensitive jobs: they count rows during a write, write in several steps, sample or iterate.
JOBS = {
    "mart_load": load.mart_load,
    "export_financial_transactions": (
        lambda mart, output_dir: exports.export_financial_transactions(
            mart, EXPORT_START, EXPORT_END, output_dir
        )
    ),
    "ledger_incremental_export": lambda mart, output_dir: ledger_archive.ledger_incremental_export(
        mart, output_dir, runs=2
    ),
    "ledger_running_balance": lambda mart, output_dir: ledger.ledger_running_balance(
        mart
    ),
    "reversal_chains": lambda mart, output_dir: claims.reversal_chains(mart),
}


@pytest.mark.parametrize("name", JOBS)
def test_task_retry_does_not_drop_or_duplicate_rows(
    spark, awkward_extract, as_on_a_cluster, tmp_path, name
):
    source_mart = read_extract(spark, awkward_extract)
    failure_marker = tmp_path / "died"

    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("killed by the test")

    def read_table_with_fault_injection(table):
        df = source_mart[table]
        if table in ("financial_transaction", "claim_payable"):
            return df.mapInArrow(fail_at_end_of_first_attempt, df.schema)
        return df

    result_df = JOBS[name](
        Mart(spark, read_table_with_fault_injection, "unreliable"),
        str(tmp_path / "output"),
    )
    assert_matches_sql(result_df, SQL[name], awkward_extract)
    assert failure_marker.exists()
