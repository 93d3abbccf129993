"""Marts maintained incrementally from changes to a clean order line table, avoiding full rebuilds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from orderflow.columns import CLEAN_KEY
from orderflow.functions.money import to_exact_amount, from_parts, to_cents
from orderflow.operators.joins import lookup_join
from orderflow.sources.catalog import Contents
from orderflow.sources.keyed import KeyedTable
from orderflow.sources.partitioning import Partitioning
from orderflow.sources.scratch import materialize, scratch_scope
from orderflow.sources.table import Progress, Table, Version

BY_MONTH = Partitioning("month", "format_string('%s_%s', ano, mes)", shuffle=False)

# Measures summed per group. The two non-null counts distinguish a zero sum from a group with no values.
_ADDITIVE_MEASURES = (
    "fits",
    "outsize",
    "amount_values",
    "units",
    "unit_values",
    "linhas",
    "pedidos",
)
_SOURCE_VERSION = "source_version"
_COUNTS_VERSION = "counts_version"


@dataclass(frozen=True)
class IncrementalMart:
    """Revenue, units, line counts and distinct order counts of ``source`` by ``groups``, stored in ``table``.

    Each refresh applies the delta between the upserted lines and the lines they replace. An auxiliary table tracks
    line counts per order and group, so distinct order counts can be updated exactly from the same delta. If
    ``partitioning`` is set, only partitions containing groups whose measures changed are rewritten.
    """

    source: Table
    table: Table
    groups: Sequence[str]
    partitioning: Partitioning | None = None

    def catch_up(self, progress: Progress | None = None) -> Version:
        """Refresh the mart to the current source version; a no-op if it is already up to date.

        Falls back to a full rebuild if the source had changes other than upserts, or if an amount of over 21 digits
        was removed, since it cannot be subtracted exactly.
        """
        base_version = self.table.current()
        source_version = self.source.current().number
        processed_version = base_version.progress.get(_SOURCE_VERSION, 0)
        progress = {**(progress or {}), _SOURCE_VERSION: source_version}
        if processed_version == source_version:
            return base_version
        with scratch_scope():
            if changes := KeyedTable(self.source, CLEAN_KEY).changed_since(
                processed_version
            ):
                order_deltas_df = self._per_order(*changes)
                if order_deltas_df.where("outsize_gone").isEmpty():
                    return self._move_by(order_deltas_df, base_version, progress)
            source_df = self.source.read_version(source_version)
            return self._rebuild(
                self._per_order(source_df.limit(0), source_df), base_version, progress
            )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the mart's measures at the given version, defaulting to the latest."""
        mart_df = (
            self.table.read() if version is None else self.table.read_version(version)
        )
        return mart_df.select(
            *self.groups, "vendas_total", "quantidade_total", "linhas", "pedidos"
        )

    @property
    def _line_counts(self) -> KeyedTable:
        counts_table = Table(
            self.table.spark, f"{self.table.name}_lines", f"{self.table.location}_lines"
        )
        return KeyedTable(counts_table, ["numero_pedido", *self.groups])

    def _rebuild(
        self, order_totals_df: DataFrame, base_version: Version, progress: Progress
    ) -> Version:
        counts_table = self._line_counts
        counts_version = counts_table.rewrite(
            order_totals_df.select(*counts_table.key, "linhas"), "rebuild"
        )
        totals_df = self._totals(order_totals_df.withColumn("pedidos", lit(1)))
        contents = Contents(
            totals_df.schema, self.table.write_folders(totals_df, self.partitioning)
        )
        return self.table.publish(
            base_version,
            "rebuild",
            contents,
            {**progress, _COUNTS_VERSION: counts_version.number},
        )

    def _move_by(
        self, order_deltas_df: DataFrame, base_version: Version, progress: Progress
    ) -> Version:
        counts_table = self._line_counts
        counts_table.table.rewind(base_version.progress[_COUNTS_VERSION])
        counts_table.fold_if_due()
        previous_counts_df = counts_table.rows_of(order_deltas_df).withColumnRenamed(
            "linhas", "held"
        )
        deltas_df = lookup_join(
            order_deltas_df, previous_counts_df, counts_table.key, "left"
        ).fillna({"held": 0})
        deltas_df = materialize(
            deltas_df.withColumn(
                "pedidos", expr("int(held + linhas > 0) - int(held > 0)")
            )
        )
        updated_counts_df = deltas_df.where("linhas <> 0").selectExpr(
            *counts_table.key, "held + linhas AS linhas"
        )
        progress = {
            **progress,
            _COUNTS_VERSION: counts_table.upsert(updated_counts_df, "catch up").number,
        }

        group_deltas_df = self._summed(deltas_df).where(
            " OR ".join(f"{name} <> 0" for name in _ADDITIVE_MEASURES)
        )
        if self.partitioning is None:
            measures_df = self.table.read_folders(
                base_version.folders, group_deltas_df.schema
            ).unionByName(group_deltas_df)
            return self.table.replace(self._totals(measures_df), progress)
        affected_partitions = self.table.section(self.partitioning, group_deltas_df)
        measures_df = affected_partitions.rows.select(
            *group_deltas_df.columns
        ).unionByName(group_deltas_df)
        return affected_partitions.replace(
            self._totals(measures_df), "catch up", progress
        )

    def _per_order(self, removed_df: DataFrame, added_df: DataFrame) -> DataFrame:
        """Compute measure deltas per order and group from the removed and added lines."""
        signed_df = removed_df.withColumn("_sign", lit(-1)).unionByName(
            added_df.withColumn("_sign", lit(1))
        )
        return materialize(
            signed_df.withColumn("_amount", to_exact_amount("vendas_calculado"))
            .groupBy(*self.groups, "numero_pedido")
            .agg(
                expr("sum(IF(_sign > 0, _amount.fits, -_amount.fits)) AS fits"),
                expr("sum(_sign * _amount.outsize) AS outsize"),
                expr("any(_sign < 0 AND _amount.outsize <> 0) AS outsize_gone"),
                expr("sum(IF(_amount.fits IS NULL, 0, _sign)) AS amount_values"),
                expr("sum(_sign * bigint(quantidade_pedida)) AS units"),
                expr("sum(IF(quantidade_pedida IS NULL, 0, _sign)) AS unit_values"),
                expr("sum(_sign) AS linhas"),
            )
        )

    def _totals(self, measures_df: DataFrame) -> DataFrame:
        output_columns = {
            "vendas_total": when(
                col("amount_values") > 0, to_cents(from_parts("fits", "outsize"))
            ),
            "quantidade_total": when(col("unit_values") > 0, col("units")),
        }
        totals_df = (
            self._summed(measures_df).where("linhas > 0").withColumns(output_columns)
        )
        # The result is small, but partitioned marts write a file per group, so repartition to write on all cores.
        num_partitions = self.table.spark.sparkContext.defaultParallelism
        return (
            totals_df.repartition(num_partitions, *self.groups)
            if self.partitioning
            else totals_df
        )

    def _summed(self, measures_df: DataFrame) -> DataFrame:
        sum_exprs = [
            expr(f"zeroifnull(sum({name})) AS {name}") for name in _ADDITIVE_MEASURES
        ]
        return (
            measures_df.groupBy(*self.groups)
            .agg(*sum_exprs)
            .withColumn("fits", col("fits").cast("decimal(38,6)"))
        )
