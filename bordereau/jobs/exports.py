"""CSV export jobs. Each runs on its own, and the four standard exports can also run as a resumable batch.

Each export is a directory of CSV files in the format described in `sources.csv_files`. A rerun overwrites it.
"""

import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from bordereau.functions.dates import DEFAULT_ZONE
from bordereau.jobs.concurrency import run_concurrently
from bordereau.plans.coverage import (
    all_policies_flat,
    on_risk_flat,
    materialize_flat_covers,
)
from bordereau.plans.incurred import loss_run
from bordereau.plans.ledger import financial_transactions, transaction_financial_impact
from bordereau.sources.csv_files import count_records, is_complete, read_csv, write_csv
from bordereau.sources.mart import Mart
from bordereau.sources.run_log import RunLog
from bordereau.sources.scratch import temporary_tables

logger = logging.getLogger(__name__)

_COVERAGE_EXPORTS = ("export_on_risk", "export_all_policies")


def export_on_risk(
    mart: Mart,
    product: str,
    as_of: int,
    output: str,
    tz: str = DEFAULT_ZONE,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Export a product's coverage at `as_of` and return the written data.

    The output has one column per custom field, limited to `columns` if given.
    """
    return _export(lambda: on_risk_flat(mart, product, as_of, tz, columns), output)


def export_all_policies(
    mart: Mart,
    product: str,
    start: int,
    end: int,
    output: str,
    tz: str = DEFAULT_ZONE,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Export a product's coverage in `[start, end]` and return the written data.

    The output has one column per custom field, limited to `columns` if given.
    """
    return _export(
        lambda: all_policies_flat(mart, product, start, end, tz, columns), output
    )


def export_transaction_financial_impact(
    mart: Mart, product: str, start: int, end: int, output: str
) -> DataFrame:
    """Export a product's posted amounts per policy modification for the period and return the written data."""
    return _export(
        lambda: transaction_financial_impact(mart, product, start, end), output
    )


def export_financial_transactions(
    mart: Mart, start: int, end: int, output: str
) -> DataFrame:
    """Export the period's ledger for all products and return the written data."""
    return _export(lambda: financial_transactions(mart, start, end), output)


def export_loss_run(mart: Mart, as_of: int, output: str) -> DataFrame:
    """Export each claim's paid, outstanding and incurred amounts at `as_of` and return the written data."""
    return _export(lambda: loss_run(mart, as_of), output)


def export_report_batch(
    mart: Mart, product: str, start: int, end: int, output: str, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Write the four standard exports to the `output` directory and return their names and record counts.

    On-risk coverage is evaluated at `start`. If the previous batch in this directory was interrupted, exports it
    completed with the same parameters are skipped. Otherwise all four are rewritten. The two coverage exports
    share their lookups and custom field processing.
    """
    spark, period = mart.spark, f"{start}-{end}"
    exports = {
        "export_on_risk": (
            f"on_risk_report_{start}.csv",
            partial(on_risk_flat, mart, product, start, tz),
        ),
        "export_all_policies": (
            f"all_policies_report_{period}.csv",
            partial(all_policies_flat, mart, product, start, end, tz),
        ),
        "export_transaction_financial_impact": (
            f"txn_financial_impact_report_{period}.csv",
            partial(transaction_financial_impact, mart, product, start, end),
        ),
        "export_financial_transactions": (
            f"financial_txns_{period}.csv",
            partial(financial_transactions, mart, start, end),
        ),
    }

    def write_if_missing(report: str, label: str, **kwargs) -> None:
        name, build_report = exports[report]
        if is_complete(spark, f"{output}/{name}", label):
            logger.info("keeping %s, which the stopped run had finished", name)
        else:
            _export(partial(build_report, **kwargs), f"{output}/{name}", label)

    def write_coverage_exports(label: str) -> None:
        with temporary_tables():
            coverage_by_report = {}
            if not any(
                is_complete(spark, f"{output}/{exports[report][0]}", label)
                for report in _COVERAGE_EXPORTS
            ):
                coverage_by_report = dict(
                    zip(
                        _COVERAGE_EXPORTS,
                        materialize_flat_covers(mart, product, start, end, tz),
                    )
                )
            run_concurrently(
                spark,
                lambda report: write_if_missing(
                    report, label, cover=coverage_by_report.get(report)
                ),
                _COVERAGE_EXPORTS,
            )

    ledger_writers = [
        partial(write_if_missing, report)
        for report in exports
        if report not in _COVERAGE_EXPORTS
    ]
    with RunLog(spark, output).run() as run_id:
        label = hashlib.sha256(
            json.dumps([run_id, mart.source, product, start, end, tz]).encode()
        ).hexdigest()[:16]
        run_concurrently(
            spark, lambda write: write(label), [write_coverage_exports, *ledger_writers]
        )
    count_dfs = (
        count_records(spark, f"{output}/{name}").select(
            lit(report).alias("report"), lit(name).alias("output_name"), "row_count"
        )
        for report, (name, _) in exports.items()
    )
    return reduce(DataFrame.union, count_dfs)


def _export(
    build_report: Callable[[], DataFrame], output: str, label: str = "export"
) -> DataFrame:
    with temporary_tables():
        df = build_report()
        write_csv(df, output, label)
    logger.info("exported %d columns to %s", len(df.columns), output)
    return read_csv(df.sparkSession, output, df.schema)
