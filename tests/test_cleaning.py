"""Test cleaning rules and marts against hand-computed results, using a file with each kind of data quality issue."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, monotonically_increasing_id

from orderflow.columns import CLEAN_COLUMNS
from orderflow.operators import marts
from orderflow.operators.cleaning import (
    NOTEBOOK_CLEANING,
    NOTEBOOK_COLUMNS,
    PRODUCTION_CLEANING,
    parse_dates,
)
from orderflow.sources.landing import read_csv
from tests.comparing import assert_rows_equal, to_tuples
from tests.rows import HEADER, clean_row, make_clean_df, raw_row, make_raw_df

# Synthetic test data.
DIRTY_RECORDS = """
2,4,2.5,1,10.0,1/15/2021 0:00,cancelled,1,1,2021
1,2,10.0,1,20.0,1/15/2021 0:00,Shipped,4,12,1999
1,2,10.0,1,20.0,1/15/2021 0:00,Shipped,4,12,1999
1,3,5.5,2,18.0,1/15/2021 0:00,Shipped,1,1,2021
,1,9.0,1,9.0,2/1/2021 0:00,Shipped,1,2,2021
3,1,1.005,1,1.01,12/31/2021 23:59,On Hold,4,12,2021
4,0,7.0,1,0.0,4/1/2022 0:00,Disputed,2,4,2022
5,2,3.0,,6.0,4/2/2022 0:00,Backorder,2,4,2022
6,1,8.0,1,8.0,2022-07-04,Resolved,3,7,2022
7,5,2.0,1,10.0,2/30/2022 0:00,In Process,1,2,2022
8,1,,1,4.0,7/5/2022 0:00,,3,7,2022
"""


@pytest.fixture
def faulty(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(HEADER + DIRTY_RECORDS)
    return read_csv(spark, str(tmp_path)).withColumn(
        "ingest_id", monotonically_increasing_id()
    )


def test_production_cleaning_yearly_totals(faulty):
    yearly_df = marts.SALES_BY_YEAR.build(PRODUCTION_CLEANING.apply(faulty))
    assert to_tuples(yearly_df) == [
        (2022, 14.0, 4, 4),
        (2021, 47.51, 10, 4),
        (None, 10.0, 5, 1),
    ]


def test_notebook_cleaning_drops_same_day_orders_and_lines_without_amounts(faulty):
    yearly_df = marts.ORDERS_BY_YEAR.build(NOTEBOOK_CLEANING.apply(faulty))
    assert_rows_equal(
        yearly_df,
        [(2022, 2, 14.0, 3, 1), (2021, 2, 37.51, 6, 3), (None, 1, 10.0, 5, 1)],
    )


def test_cleaning_handles_inferred_date_type(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(
        HEADER + "\n1,2,10.0,1,20.0,2003-05-06,SHIPPED,0,0,0" * 2
    )
    clean_df = PRODUCTION_CLEANING.apply(read_csv(spark, str(tmp_path)))
    assert tuple(clean_df.columns) == CLEAN_COLUMNS
    assert to_tuples(clean_df.select("trimestre", "mes", "ano", "status_pedido")) == [
        (2, 5, 2003, "ENVIADO")
    ]


def test_strict_parsing_error_includes_invalid_date(faulty):
    with pytest.raises(PySparkException, match="2/30/2022"):
        parse_dates(faulty, strict=True).collect()


def test_deduplication_prioritizes_arrival_time_regardless_of_partitioning(spark):
    raw_df = make_raw_df(
        spark,
        [
            raw_row(quantity=1, day=5),
            raw_row(quantity=2, day=5),
            raw_row(quantity=3, day=4),
        ],
    )
    for num_partitions in (1, 3):
        assert to_tuples(
            PRODUCTION_CLEANING.apply(raw_df.repartition(num_partitions)).select(
                "quantidade_pedida"
            )
        ) == [(2,)]


def test_line_corrected_to_zero_does_not_fall_back_to_older_row(spark):
    assert NOTEBOOK_CLEANING.apply(
        make_raw_df(spark, [raw_row(quantity=5), raw_row(quantity=0, day=1)])
    ).isEmpty()


def test_only_production_cleaning_preserves_extra_columns(spark):
    raw_df = make_raw_df(spark, [raw_row()]).withColumn("sales.channel", lit("web"))
    assert tuple(PRODUCTION_CLEANING.apply(raw_df).columns) == (
        *CLEAN_COLUMNS[:-1],
        "sales.channel",
        "vendas_calculado",
    )
    assert tuple(NOTEBOOK_CLEANING.apply(raw_df).columns) == NOTEBOOK_COLUMNS


def test_notebook_marts_sum_stored_amount(spark):
    clean_df = make_clean_df(spark, [clean_row(quantity=128_000, price=0.0078125)])
    assert [
        mart.build(clean_df).first().vendas_total for mart in marts.NOTEBOOK_MARTS
    ] == [1000.0] * 3


def test_tied_mart_rows_have_same_rank(spark):
    clean_df = make_clean_df(
        spark, [clean_row(status=status) for status in ("a", "a", "b", "b", None)]
    )
    union_df = marts.union_marts(
        [(marts.SALES_BY_STATUS, marts.SALES_BY_STATUS.build(clean_df))]
    )
    assert_rows_equal(
        union_df.select("status_pedido", "sort_rank"), [("a", 1), ("b", 1), (None, 3)]
    )
