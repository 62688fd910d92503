"""Tests for mart readers, schema validation, CSV round trips and intermediate table storage."""

import os
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from bordereau import Mart, read_catalog, read_extract
from bordereau.sources import scratch
from bordereau.sources.csv_files import count_records, read_csv, write_csv
from bordereau.sources.extract import stream_extract_table
from bordereau.sources.files import IncompleteOutputError
from bordereau.sources.schemas import MART_SCHEMAS, SchemaError, conform_to_schema
from tests.support.compare import create_df, collect_sorted_rows
from tests.support.extracts import EDGE_CASE_TEXTS, write_extract


def test_extract_tables_match_declared_schemas(spark, awkward_extract):
    mart = read_extract(spark, awkward_extract)
    for table, expected_schema in MART_SCHEMAS.items():
        assert dict(mart[table].dtypes) == {
            field.name: field.dataType.simpleString() for field in expected_schema
        }


def test_schema_drift_error_lists_all_mismatches(spark, tmp_path):
    extract_dir = write_extract(tmp_path)
    path = tmp_path / "invoice_payment.parquet"
    assert read_extract(spark, extract_dir)["invoice_payment"].isEmpty()
    pq.write_table(
        pa.table({"invoice_locator": ["I"], "posted_timestamp": ["today"]}), path
    )
    with pytest.raises(
        SchemaError,
        match="posted_timestamp is string, not bigint; reverse_timestamp is missing",
    ):
        read_extract(spark, extract_dir)["invoice_payment"]
    with pytest.raises(SchemaError):
        stream_extract_table(spark, extract_dir, "invoice_payment")


def test_schema_validation_checks_array_elements(spark, tmp_path):
    pq.write_table(
        pa.table({"locator": ["C"], "sub_claims": [[{"locator": 1}]]}),
        tmp_path / "claim.parquet",
    )
    with pytest.raises(SchemaError, match="sub_claims.locator is bigint"):
        read_extract(spark, str(tmp_path))["sub_claim"]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table invoice"):
        read_extract(spark, str(tmp_path))["invoice"]
    with pytest.raises(KeyError, match="invoices"):
        read_extract(spark, str(tmp_path))["invoices"]


def test_conform_to_schema_widens_numeric_types_and_rejects_lossy_casts(spark):
    expected_schema = create_df(spark, "id long, amount decimal(18,4)", []).schema
    assert (
        conform_to_schema(
            "t", create_df(spark, "id int, amount decimal(12,2)", []), expected_schema
        ).schema
        == expected_schema
    )
    with pytest.raises(SchemaError, match=r"amount is decimal\(18,6\)"):
        conform_to_schema(
            "t", create_df(spark, "id int, amount decimal(18,6)", []), expected_schema
        )


def test_combined_views_match_for_flat_and_nested_sources(spark, awkward_extract):
    nested_mart = read_extract(spark, awkward_extract)
    flat_mart = Mart(spark, nested_mart.__getitem__, "flat")
    views = (
        lambda mart: mart.claim_lines(),
        lambda mart: mart.claim_lines(keep_empty_claims=True),
        lambda mart: mart.upper_segments(),
        lambda mart: mart.custom_fields().where("entity != 'other'"),
    )
    for view in views:
        assert collect_sorted_rows(
            view(flat_mart), *view(nested_mart).columns
        ) == collect_sorted_rows(view(nested_mart))


def test_reads_mart_from_catalog(spark, awkward_extract):
    invoices_df = read_extract(spark, awkward_extract)["invoice"]
    invoices_df.createOrReplaceGlobalTempView("invoice")
    assert collect_sorted_rows(
        read_catalog(spark, "global_temp")["invoice"]
    ) == collect_sorted_rows(invoices_df)


@pytest.mark.parametrize("last_column", ["z", "A"])
@settings(max_examples=8, deadline=None, database=None)
@given(texts=st.lists(st.none() | st.text() | st.text('",\\\r\n \x00#'), max_size=40))
@example(
    texts=[
        *EDGE_CASE_TEXTS,
        None,
        "null",
        "\\N",
        '""',
        '"\x00',
        "\ufeffmark",
        "long " * 5_000,
    ]
)
def test_csv_round_trip_preserves_arbitrary_text(
    spark, tmp_path_factory, last_column, texts
):
    records = [(text, i, Decimal("-0.0001"), text) for i, text in enumerate(texts)]
    source_df = create_df(
        spark, "a string, n long, amount decimal(18,4), z string", records
    ).toDF("a", "n", 'x.y, "z"\n', last_column)
    path = str(tmp_path_factory.mktemp("csv") / "report [1].csv")
    write_csv(source_df, path)
    result_df = read_csv(spark, path, source_df.schema)
    assert result_df.dtypes == source_df.dtypes
    assert sorted(map(tuple, result_df.collect()), key=lambda row: row[1]) == records
    assert count_records(spark, path).first().row_count == len(texts)


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    write_csv(spark.range(1), str(tmp_path))
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), spark.range(1).toDF("other").schema).collect()


def test_read_csv_rejects_output_with_missing_part_file(spark, tmp_path):
    df = spark.range(0, 10, numPartitions=2)
    write_csv(df, str(tmp_path / "out"))
    next((tmp_path / "out").glob("part-*.csv")).unlink()
    with pytest.raises(IncompleteOutputError):
        read_csv(spark, str(tmp_path / "out"), df.schema)


@pytest.mark.parametrize(
    "target, present",
    [
        ("notes.txt", "notes.txt"),
        ("theirs", "theirs/part-0.csv"),
        ("ours", "ours/notes.txt"),
    ],
)
def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path, target, present):
    write_csv(spark.range(1), str(tmp_path / "ours"))
    (tmp_path / "theirs").mkdir()
    (tmp_path / present).write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / present).read_text() == "keep"


def test_write_csv_does_not_overwrite_its_own_input(spark, tmp_path):
    df = spark.range(3)
    path = str(tmp_path / "report 100% [é]")
    for output_dir in (path, f"{path} copy"):
        write_csv(df, output_dir)
    with pytest.raises(FileExistsError, match="own input"):
        write_csv(read_csv(spark, path, df.schema), path)
    assert read_csv(spark, path, df.schema).count() == 3
    write_csv(read_csv(spark, f"{path} copy", df.schema), path)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_temporary_tables_removes_only_tables_created_in_context(spark):
    before_df = scratch.materialize(spark.range(1), "before")
    with scratch.temporary_tables():
        inside_df = scratch.materialize(before_df, "inside")
    after_df = scratch.materialize(before_df, "after")
    files = (
        Path(urlparse(df.inputFiles()[0]).path)
        for df in (before_df, inside_df, after_df)
    )
    assert [file.exists() for file in files] == [True, False, True]


def session_without_checkpoint_folder(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(session_without_checkpoint_folder(master))


def test_local_mode_defaults_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", os.fspath(tmp_path))
    session = session_without_checkpoint_folder("local[4]")
    scratch.get_checkpoint_folder(session)
    assert (
        Path(*session.sparkContext.setCheckpointDir.call_args.args).parent == tmp_path
    )
