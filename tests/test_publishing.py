"""Test that the last successful export remains complete and readable when a rerun fails."""

from pathlib import Path
from unittest.mock import patch

import pytest

from bordereau.jobs.exports import export_financial_transactions
from bordereau.sources.csv_files import count_records, read_csv, write_csv
from bordereau.sources.files import IncompleteOutputError, Location
from bordereau.sources.publishing import read_published, list_superseded_versions
from tests.support.book import make_transaction
from tests.support.compare import collect_sorted_rows
from tests.support.stops import stopping_before_marker


def test_failed_rerun_preserves_export_without_adding_files(spark, tmp_path):
    path = str(tmp_path / "report.csv")
    df = spark.range(0, 100, numPartitions=4)
    write_csv(df, path)
    part_files = set(tmp_path.rglob("part-*"))
    with pytest.raises(Exception, match="halfway"):
        write_csv(df.selectExpr("if(id = 70, raise_error('halfway'), -id) AS id"), path)
    assert collect_sorted_rows(read_csv(spark, path, df.schema)) == collect_sorted_rows(
        df
    )
    assert (
        set((tmp_path / "report.csv").glob("part-*")) == part_files
        and list_superseded_versions(spark, path) == []
    )


def test_export_is_replaced_only_after_new_version_completes(spark, book, tmp_path):
    mart = book(
        financial_transaction=[
            make_transaction(n, 1, posted_timestamp=n) for n in range(4)
        ]
    )
    path = str(tmp_path / "ledger.csv")
    first_export_df = export_financial_transactions(mart, 0, 3, path)
    with stopping_before_marker("*/_COMPLETE*"):
        export_financial_transactions(mart, 2, 9, path)
    assert collect_sorted_rows(first_export_df, "id") == [(0,), (1,), (2,)]
    assert collect_sorted_rows(
        export_financial_transactions(mart, 2, 9, path), "id"
    ) == [(2,), (3,)]
    (superseded_path,) = list_superseded_versions(spark, path)
    assert collect_sorted_rows(
        read_csv(spark, superseded_path, first_export_df.schema), "id"
    ) == [(0,), (1,), (2,)]


def test_failure_between_renames_keeps_previous_export_current(spark, tmp_path):
    path = str(tmp_path / "report.csv")
    original_rename = Location.rename

    def fail_on_final_rename(source: Location, target: Location) -> None:
        if target.path == path:
            raise OSError("stopped by the test")
        original_rename(source, target)

    for row_count in (1, 2):
        write_csv(spark.range(row_count), path)
    with patch.object(Location, "rename", fail_on_final_rename), pytest.raises(
        OSError, match="stopped"
    ):
        write_csv(spark.range(3), path)
    assert (
        collect_sorted_rows(count_records(spark, path)) == [(2,)]
        and len(list_superseded_versions(spark, path)) == 1
    )
    write_csv(spark.range(4), path)
    row_counts = [
        count_records(spark, version).first()[0]
        for version in (*list_superseded_versions(spark, path), path)
    ]
    assert row_counts == [1, 2, 4]


def test_precreated_output_directory_keeps_inode_and_permissions(spark, tmp_path):
    (output_dir := tmp_path / "shared").mkdir(0o750)
    original_stat = output_dir.stat()
    write_csv(spark.range(3), str(output_dir))
    assert (output_dir.stat().st_ino, output_dir.stat().st_mode) == (
        original_stat.st_ino,
        original_stat.st_mode,
    )
    assert collect_sorted_rows(count_records(spark, str(output_dir))) == [(3,)]


def test_read_published_rejects_unpublished_tables(spark, tmp_path: Path):
    spark.range(1).write.parquet(str(tmp_path / "table"))
    with pytest.raises(IncompleteOutputError):
        read_published(spark, str(tmp_path), "table")
