"""Test the physical plan properties that let jobs scale to large and skewed tables."""

import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from orderflow.operators.cleaning import PRODUCTION_CLEANING
from orderflow.operators.joins import lookup_join
from orderflow.operators.marts import PRODUCTION_MARTS, SALES_BY_YEAR, aggregate_marts
from orderflow.operators.merge import merge, replace_keys
from orderflow.operators.ordered import OrderedGroups
from orderflow.operators.similarity import SimilarSets
from orderflow.plans import operations, quality, sales
from orderflow.sources.dataset import Dataset
from orderflow.sources.landing import CsvFiles
from tests.rows import clean_row, make_clean_df, make_uploads_df


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS v"
    )


def test_cleaning_pushes_down_filter_and_deduplicates_before_single_shuffle(
    spark, small_data
):
    plan = get_physical_plan(
        PRODUCTION_CLEANING.apply(Dataset(spark, small_data).raw())
    )
    assert "PushedFilters: [IsNotNull(ordernumber)]" in plan
    _, pre_shuffle_plan = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_mart_scan_prunes_unused_columns(spark, small_data):
    plan = get_physical_plan(SALES_BY_YEAR.build(Dataset(spark, small_data).clean()))
    assert (
        "ReadSchema: struct<quantidade_pedida:int,ano:int,vendas_calculado:double>"
        in plan
    )


def test_mart_aggregation_avoids_per_order_sums(spark):
    plan = get_physical_plan(
        aggregate_marts(make_clean_df(spark, [clean_row()]), PRODUCTION_MARTS)
    )
    order_aggregates = re.findall(
        r"Aggregate\(keys=\[.*numero_pedido.*functions=(.*)", plan
    )
    assert order_aggregates and not any(
        "sum(" in functions for functions in order_aggregates
    )


def test_header_lookup_is_not_repeated_per_record(spark):
    fields_df = CsvFiles.from_uploads(
        make_uploads_df(spark, ["A,B,a\n1,2,3", "b\n4"])
    ).texts({"a": "a", "b": "b"})
    assert "array_position" not in get_physical_plan(fields_df)
    assert {(row.a, row.b) for row in fields_df.collect()} == {("1", "2"), (None, "4")}


@pytest.mark.parametrize("keys", [["k"], []])
def test_window_chunks_are_smaller_than_average_partition(skewed, keys):
    groups = OrderedGroups.of(skewed, keys, ["v"])
    chunked_df = (
        groups.hot.unionByName(groups.plain, allowMissingColumns=True)
        if keys
        else groups.hot
    )
    max_chunk_size, total_rows = (
        chunked_df.groupBy(*keys, "_chunk")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    assert max_chunk_size < 90_000 / 8 and total_rows == 90_000


def test_chained_windows_do_not_add_scans(skewed):
    groups = OrderedGroups.of(skewed, ["k"], ["v"])
    scan_counts = []
    for step in range(4):
        groups = groups.previous(f"before_{step}", "v")
        scan_counts.append(
            len(re.findall(r"FileScan|Range \(", get_physical_plan(groups.rows())))
        )
    assert max(scan_counts) == scan_counts[0]


@pytest.mark.parametrize("tasks", [2000, 20_000])
def test_window_chunking_scales_to_thousands_of_tasks(skewed, configure, tasks):
    configure("spark.sql.shuffle.partitions", str(tasks))
    groups = OrderedGroups.of(skewed, [], ["v"])
    configure("spark.sql.shuffle.partitions", "8")
    ranked_df = groups.running_totals(rank=lit(1)).hot
    chunk_count, rank_count, max_rank = ranked_df.agg(
        count_distinct("_chunk"), count_distinct("rank"), F.max("rank")
    ).first()
    assert chunk_count > tasks
    assert rank_count == max_rank == 90_000


def lookup_between_aggregates(rows, other, keys):
    return (
        lookup_join(rows, other.groupBy(*keys).count(), keys)
        .groupBy(*keys)
        .agg(F.max(col("v") / col("count")))
    )


@pytest.mark.parametrize("join", [merge, replace_keys, lookup_between_aggregates])
def test_aqe_splits_skewed_join_partition(spark, skewed, configure, join):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    result_df = join(skewed, spark.range(1000).selectExpr("id AS k", "id AS v"), ["k"])
    result_df.toArrow()
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "plan",
    [
        sales.order_abc_classes,
        sales.order_value_percentiles,
        sales.monthly_growth,
        sales.daily_revenue_trend,
        sales.revenue_restatement,
        sales.status_transitions,
        quality.audit_sample,
        quality.overlapping_deliveries,
        quality.csv_schema_inference,
        operations.drift_incidents,
    ],
    ids=lambda plan: plan.__name__,
)
def test_reports_avoid_single_partitions_nested_loop_joins_and_python_udfs(
    spark, odd_data, cut_small_tables, plan
):
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian|Python",
        get_physical_plan(plan(spark, odd_data)),
    )


def test_near_duplicate_sets_are_grouped_without_enumerating_pairs(spark):
    """Enumerating all 200 million pairs of these sets would take hours."""
    memberships_df = spark.range(20_000).selectExpr(
        "id AS set_id", "explode(array(id, -1, -2, -3)) AS member"
    )
    assert (
        SimilarSets.of(memberships_df, Fraction(1, 2))
        .groups()
        .where("root = 0")
        .count()
        == 20_000
    )
