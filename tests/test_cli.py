"""Test the command-line interface."""

import pytest

from orderflow.cli import main
from orderflow.operators.cleaning import UnreadableDateError
from orderflow.plans.directory import discover_plans
from tests.comparing import to_tuples
from tests.rows import (
    HEADER,
    clean_row,
    csv_record,
    write_landing_file,
    raw_row,
    make_raw_df,
    make_staged_df,
)


@pytest.fixture
def command(warehouse):
    return lambda *args: main(
        [*args, "--root", warehouse.root, "--prefix", warehouse.prefix]
    )


def test_each_layer_runs_separately(warehouse, command, capsys):
    write_landing_file(warehouse, "a.csv", HEADER, csv_record(1), csv_record(2))
    for layer in ("raw", "clean", "marts"):
        command(layer)
    command("show", "gold.vendas_ano")
    stdout, stderr = capsys.readouterr()
    assert "|2023|40.0|4|2|" in stdout.replace(" ", "")
    assert stderr.count("Leitura trouxe 2 registros") == 3


def test_failure_is_recorded_and_raised(warehouse, command):
    with pytest.raises(LookupError):
        command("clean")
    assert to_tuples(warehouse.metrics.read().select("stage", "outcome")) == [
        ("read_raw", "failed")
    ]


def test_batches_are_merged_and_rolled_back(
    spark, warehouse, command, tmp_path, capsys
):
    make_staged_df(spark, [(1, clean_row(1)), (2, clean_row(2))]).write.parquet(
        str(tmp_path / "staged")
    )
    command("batches", str(tmp_path / "staged"))
    command("rollback", "1")
    command("history", "silver.sales_clean")
    assert "restore version 1" in capsys.readouterr().out
    assert to_tuples(warehouse.clean.read().select("numero_pedido")) == [(1,)]


def test_ingest_loads_only_new_files_and_reports_read_them(warehouse, command, capsys):
    for filename in ("a.csv", "b.csv"):
        write_landing_file(warehouse, filename, HEADER, csv_record(1))
        command("ingest")
    command("report", "status_spellings")
    assert "|Shipped|2|1|true|SHIPPED|" in capsys.readouterr().out.replace(" ", "")


def test_import_infers_schema_of_arbitrary_csv(warehouse, command, tmp_path):
    (tmp_path / "rates.csv").write_text("day,rate\n2023-01-02,1.5\n")
    command("import", "bronze.rates", str(tmp_path))
    assert warehouse.table("bronze", "rates").read().dtypes == [
        ("day", "date"),
        ("rate", "double"),
    ]


def test_layers_run_on_existing_catalog_tables(spark, warehouse, command):
    source = f"default.{warehouse.prefix}export"
    target = f"default.{warehouse.prefix}lines"
    raw_df = make_raw_df(
        spark, [raw_row(1), raw_row(1, quantity=3, day=1)]
    ).withColumnRenamed("ordernumber", "ORDERNUMBER")
    raw_df.write.saveAsTable(source, partitionBy="year_id")
    command("clean", "--source", source, "--target", target)
    command("marts", "--source", target)
    assert to_tuples(warehouse.table("gold", "vendas_ano").read()) == [
        (2023, 30.0, 3, 1)
    ]
    assert not warehouse.raw.exists() and not warehouse.clean.exists()


def test_flow_supports_type_inference_and_strict_date_parsing(warehouse, command):
    write_landing_file(
        warehouse, "a.csv", "ORDERNUMBER,ORDERDATE,WEIGHT", "1,someday,2.5"
    )
    with pytest.raises(UnreadableDateError, match="someday"):
        command("flow", "--infer-types", "--strict-dates")
    assert ("weight", "double") in warehouse.raw.read().dtypes


def test_maintenance_commands_run(spark, warehouse, command):
    warehouse.raw.append(
        make_raw_df(
            spark,
            [raw_row(1), raw_row(1, day=1), raw_row(2, day=9, file=2, status="shiped")],
        )
    )
    for command_line in (
        "clean",
        "withdraw 2",
        "fold",
        "archive --days 5",
        "validate",
        "replay",
    ):
        command(*command_line.split())
    assert to_tuples(warehouse.clean.read().select("numero_pedido")) == [(1,)]
    assert (
        warehouse.raw.read().count()
        == warehouse.table("bronze", "accepted_rows").read().count()
        == 2
    )


def test_plan_command_writes_output(spark, small_data, tmp_path):
    main(["plan", "preview_rows", small_data, "--output", str(tmp_path / "rows")])
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 3


def test_every_plan_is_listed_with_description(capsys):
    main(["plans"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_plans())
    assert all(plan.__doc__ for plan in discover_plans().values())
