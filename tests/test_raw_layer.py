"""Test reading from the landing directory and appending to the raw table."""

import re

import pytest
from orderflow.jobs.quarantine import (
    quarantine_raw_rows,
    quarantine_records,
    replay_quarantine,
)
from orderflow.plans import layers, streams
from orderflow.plans.common_sql import CSV_FILES
from orderflow.plans.layers_sql import LOADED_RECORDS
from orderflow.sources.files import HadoopFiles
from orderflow.sources.landing import CsvFiles, list_hidden_files, write_uploads
from orderflow.streaming.layers import ingest_files
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql, to_tuples
from tests.rows import (
    HEADER,
    write_landing_file,
    local_path,
    raw_row,
    make_raw_df,
    make_uploads_df,
)


def test_write_uploads_preserves_bytes_and_is_idempotent(spark, warehouse):
    contents = ["\ufeffa,b\r\n保留中,📦", "", None]
    for _ in range(2):
        write_uploads(make_uploads_df(spark, contents), warehouse.landing)
    written_files = {
        path.name: path.read_bytes().decode()
        for path in local_path(warehouse.landing).iterdir()
    }
    assert written_files == {
        "1_2023-01-02T00.00.00.csv": contents[0],
        "2_2023-01-03T00.00.00.csv": "",
    }


@pytest.mark.parametrize("plan", [layers.raw_load, streams.stream_file_ingest])
def test_large_and_small_files_load_identically(
    spark, odd_data, monkeypatch, configure, plan
):
    """Cap the binary file length so Spark fails if it reads a large file as a single record."""
    configure("spark.sql.sources.binaryFile.maxLength", "200")
    monkeypatch.setattr("orderflow.sources.landing.SMALL_FILE_BYTES", 200)
    assert_matches_sql(plan(spark, odd_data), LOADED_RECORDS, odd_data)


@pytest.mark.parametrize("small_file_bytes", [0, 1000])
def test_trailing_carriage_return_is_not_a_line_terminator(
    spark, warehouse, monkeypatch, small_file_bytes
):
    monkeypatch.setattr("orderflow.sources.landing.SMALL_FILE_BYTES", small_file_bytes)
    for name, content in enumerate(
        ["a\r\nx\r\ny\r", "b\nx\n\r", "c\nx\r\r", "d\nx\r\n", "e\r"]
    ):
        write_landing_file(warehouse, f"{name}.csv", content)
    csv_files = CsvFiles.from_folder(spark, warehouse.landing)
    assert_rows_equal(
        csv_files.files.select("header", "record_count"),
        [("a", 2), ("b", 2), ("c", 1), ("d", 1), ("e\r", 0)],
    )
    expected = [
        ("a", 1, "x"),
        ("a", 2, "y\r"),
        ("b", 1, "x"),
        ("b", 2, "\r"),
        ("c", 1, "x\r\r"),
        ("d", 1, "x"),
    ]
    assert_rows_equal(
        csv_files.records.select("header", "record_no", "record_text"), expected
    )


def test_lists_hidden_files_in_mounted_directory_without_fetching_file_status(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "_in [1]"
    hidden_files = [".a b%.CSV", "_old/c.csv", "day/.late/_d.csv", "day/_e.csv"]
    for name in (*hidden_files, "f.csv", "day/g.csv", "_SUCCESS", ".f.csv.crc"):
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).touch()
    expected = [f"file:{landing_dir / name}" for name in hidden_files]
    with monkeypatch.context() as patch:
        patch.setattr(
            HadoopFiles,
            "_glob",
            lambda *_: pytest.fail("fetched the status of every file"),
        )
        assert list_hidden_files(spark, str(landing_dir)) == expected
    monkeypatch.setattr(HadoopFiles, "mounted", lambda *_: None)
    assert list_hidden_files(spark, str(landing_dir)) == expected


def test_schema_check_audits_all_files_and_loads_only_matching_schemas(spark, odd_data):
    expected_sql = f"""
        SELECT file_id, 'sales_raw', if(passes, 'dados atualizados', 'schema alterado'), if(passes, len(lines) - 1, 0)
        FROM (SELECT *, names = string_split('{HEADER.lower()}', ',') AS passes FROM ({CSV_FILES}))"""
    audit_entries = to_tuples(layers.schema_drift_gate(spark, odd_data))
    assert_rows_equal(
        [entry[:4] for entry in audit_entries],
        to_tuples(run_sql(expected_sql, odd_data)),
    )
    assert all(
        re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", timestamp) and details
        for *_, timestamp, details in audit_entries
    )


def test_records_are_routed_to_accepted_or_quarantine_table(spark, warehouse, run):
    csv_files = CsvFiles.from_uploads(
        make_uploads_df(spark, ["SALES,ORDERNUMBER\n1,1\nx,y\n1\n,"])
    )
    quarantined_df = (
        quarantine_records(run, csv_files)
        .read()
        .select("record_text", "reason", "bad_column")
    )
    assert_rows_equal(
        quarantined_df, [("x,y", "bad_number", "sales"), ("1", "too_few_fields", None)]
    )
    assert_rows_equal(
        warehouse.table("bronze", "accepted_records").read().select("record_text"),
        [("1,1",), (",",)],
    )


def test_nothing_is_published_on_record_count_mismatch(spark, warehouse, run):
    csv_files = CsvFiles.from_uploads(make_uploads_df(spark, ["SALES\n1\n2"]))
    with pytest.raises(RuntimeError, match="2 rows were read"):
        quarantine_records(run, CsvFiles(csv_files.files, csv_files.records.limit(1)))
    assert warehouse.tables() == []


def test_invalid_raw_rows_are_quarantined_with_all_columns(spark, warehouse, run):
    valid_row = raw_row()
    invalid_row = raw_row(None, price=float("nan"))
    warehouse.raw.append(make_raw_df(spark, [valid_row, invalid_row]))
    assert_rows_equal(
        quarantine_raw_rows(run).read(), [(2, *invalid_row, "no_order,bad_price")]
    )
    assert_rows_equal(
        warehouse.table("bronze", "accepted_rows").read(), [(1, *valid_row)]
    )


def test_interrupted_quarantine_replay_accepts_repaired_rows_exactly_once(
    spark, warehouse, run, die_after_publishing
):
    rows = [
        raw_row(1),
        raw_row(1, 2, dated="soon", status="shiped"),
        raw_row(2, dated="soon", status=" on hold"),
    ]
    warehouse.raw.append(make_raw_df(spark, rows))
    quarantine_table = quarantine_raw_rows(run)
    with die_after_publishing("accepted_rows"):
        replay_quarantine(run)
    replay_quarantine(run)
    assert replay_quarantine(run).where("reasons IS NULL").isEmpty()
    accepted_df = (
        warehouse.table("bronze", "accepted_rows")
        .read()
        .select("ingest_id", "orderdate", "status")
    )
    assert_rows_equal(
        accepted_df, [(1, "1/15/2023 0:00", "Shipped"), (2, "2023-01-15", "SHIPPED")]
    )
    assert to_tuples(
        quarantine_table.read().select("ingest_id", "status", "reasons")
    ) == [(3, "ON HOLD", "bad_date")]
