"""Test that sketches and samples stay within their error bounds relative to exact results."""

import math
from collections import defaultdict

import pytest

from orderflow.plans import quality, sales
from orderflow.reports.raw_quality import heavy_orders, sample_for_audit
from orderflow.sources.dataset import Dataset
from tests.comparing import assert_rows_equal, run_sql, to_tuples


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_order_estimates_are_within_five_percent(spark, data_dir):
    periods_sql = """
        SELECT level, CASE level WHEN 'month' THEN date_trunc('month', data_pedido)
            WHEN 'quarter' THEN date_trunc('quarter', data_pedido) WHEN 'year' THEN date_trunc('year', data_pedido)
            END::DATE, count(*), count(DISTINCT numero_pedido)
        FROM (SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS level FROM stored_order_lines)
        WHERE data_pedido IS NOT NULL GROUP BY 1, 2"""
    exact = {row[:3]: row[3] for row in to_tuples(run_sql(periods_sql, data_dir))}
    estimated = {
        row[:3]: row[3]
        for row in to_tuples(sales.approx_orders_by_period(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_amount_quantiles_are_within_rank_error_bound(spark, data_dir):
    amounts_sql = """
        SELECT ano, status_pedido, count(*), list_sort(list(vendas_calculado))
        FROM stored_order_lines WHERE isfinite(vendas_calculado) GROUP BY 1, 2"""
    amounts = {row[:3]: row[3] for row in to_tuples(run_sql(amounts_sql, data_dir))}
    estimated = {
        row[:3]: row[3:]
        for row in to_tuples(sales.approx_amount_quantiles(spark, data_dir))
    }
    assert estimated.keys() == amounts.keys()
    for group, sorted_amounts in amounts.items():
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimated[group]):
            ranks = [
                rank
                for rank, amount in enumerate(sorted_amounts, 1)
                if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * len(sorted_amounts)) for rank in ranks)
                <= 0.002 * len(sorted_amounts) + 1
            )


def test_heavy_hitters_include_all_frequent_orders_and_exclude_rare_ones(
    spark, data_dir
):
    order_counts_sql = """
        SELECT date_trunc('month', arrived_at)::DATE AS m, ordernumber,
            sum(count(*)) OVER (PARTITION BY m)::BIGINT, count(*)
        FROM raw_order_lines WHERE ordernumber IS NOT NULL GROUP BY 1, 2"""
    exact = {row[:3]: row[3] for row in to_tuples(run_sql(order_counts_sql, data_dir))}
    estimated = {
        row[:3]: row[3]
        for row in to_tuples(quality.approx_heavy_orders(spark, data_dir))
    }
    assert {
        key for key, row_count in exact.items() if row_count * 100 >= key[2]
    } <= estimated.keys()
    for key, estimate in estimated.items():
        assert exact[key] * 200 >= key[2] >= abs(estimate - exact[key]) * 200


def test_heavy_hitter_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    raw_df = spark.range(400_000, numPartitions=4).selectExpr(
        "CASE WHEN id < 4000 THEN -1 WHEN id > 398100 THEN -2 ELSE id END AS ordernumber",
        "TIMESTAMP_NTZ '2023-01-01' AS arrived_at",
    )
    ((_, order, monthly_row_count, estimate),) = to_tuples(heavy_orders(raw_df))
    assert (order, monthly_row_count) == (-1, 400_000)
    assert abs(estimate - 4000) <= 1000


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    stored_keys = set(
        to_tuples(
            run_sql(
                "SELECT numero_pedido, numero_linha_pedido FROM stored_order_lines",
                data_dir,
            )
        )
    )
    results = to_tuples(quality.approx_new_key_filter(spark, data_dir))
    staged = run_sql(
        "SELECT change_id, numero_pedido, numero_linha_pedido FROM staged_order_lines",
        data_dir,
    )
    assert_rows_equal([row[:3] for row in results], to_tuples(staged))
    assert all(
        might_exist is False for _, _, line, might_exist in results if line is None
    )
    might_exist_by_key = {
        (order, line): might_exist
        for _, order, line, might_exist in results
        if line is not None
    }
    assert all(
        might_exist_by_key[key] for key in might_exist_by_key.keys() & stored_keys
    )
    false_positive_flags = [
        might_exist_by_key[key] for key in might_exist_by_key.keys() - stored_keys
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def test_audit_sample_has_exact_size_per_stratum_and_is_unbiased(spark, data_dir):
    strata_sql = "SELECT upper(status), list_sort(list(ingest_id)) FROM raw_order_lines GROUP BY 1"
    strata = dict(to_tuples(run_sql(strata_sql, data_dir)))
    sampled_ids = defaultdict(list)
    for ingest_id, *stratum in to_tuples(quality.audit_sample(spark, data_dir)):
        sampled_ids[tuple(stratum)].append(ingest_id)
    assert len(sampled_ids) == len(strata)
    for status, ids in strata.items():
        sample_size = min(len(ids), max(5, math.ceil(len(ids) / 100)))
        sample = sampled_ids[status, len(ids), sample_size]
        assert len(sample) == len(set(sample) & set(ids)) == sample_size
        assert (
            sample_size < 200
            or 0.35
            <= len(set(sample) & set(ids[: len(ids) // 2])) / sample_size
            <= 0.65
        )


def test_audit_sample_depends_on_seed_but_not_row_order(spark, odd_data):
    raw_df = Dataset(spark, odd_data).raw()
    sample = set(to_tuples(sample_for_audit(raw_df)))
    assert set(to_tuples(sample_for_audit(raw_df.repartition(5)))) == sample
    assert set(to_tuples(sample_for_audit(raw_df, seed=1))) != sample
