"""End-to-end tests for the command-line interface."""

import pytest

from bordereau.cli import build_parser, main
from bordereau.commands import COMMANDS
from bordereau.equivalent_sql import load_sql_statements
from bordereau.sources.csv_files import count_records
from tests.support.compare import connect_duckdb
from tests.support.extracts import write_table

SQL = load_sql_statements()


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for args in ([], *([name] for name in COMMANDS)):
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*args, "--help"])
        assert (
            exc_info.value.code == 0 and "usage: bordereau" in capsys.readouterr().out
        )


def test_result_is_printed_or_saved_as_csv(spark, awkward_extract, tmp_path, capsys):
    main(["policy_count", "--extract", awkward_extract])
    assert "|policy_count|" in capsys.readouterr().out
    main(["field_catalog", "--extract", awkward_extract, "--save", str(tmp_path)])
    expected = connect_duckdb(awkward_extract).sql(SQL["field_catalog"])
    assert count_records(spark, str(tmp_path)).first().row_count == len(expected)


def test_missing_required_argument_is_named_in_error(capsys):
    with pytest.raises(SystemExit):
        main(["on_risk", "--extract", "anywhere", "--as-of", "2022-11-22"])
    assert "--product" in capsys.readouterr().err


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["policy_count", "--extract", str(tmp_path)])
    assert (
        exc_info.value.code == 1
        and "the extract has no table insurance_policy" in capsys.readouterr().err
    )


def test_stream_compaction_lists_superseded_paths(spark, tmp_path, capsys):
    command = [
        "stream_payment_dedup",
        "--extract",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
    ]
    for batch_id, options in enumerate([[], ["--compact", "--superseded"]]):
        payments = [{"invoice_locator": "I", "posted_timestamp": batch_id}]
        write_table(
            tmp_path / "invoice_payment.parquet" / f"{batch_id}.parquet",
            "invoice_payment",
            payments,
        )
        capsys.readouterr()
        main(command + options)
    superseded_paths = [
        path.removeprefix(f"{tmp_path}/out/table/")
        for path in capsys.readouterr().out.split()
    ]
    assert superseded_paths == [
        "batches_0_0",
        "batches_1_1",
        "_committed/batches_0_0",
        "_committed/batches_1_1",
    ]
