"""Window functions that stay parallel on skewed keys.

A regular window sends all rows for a key to one task. Here, hot keys are isolated and range-partitioned into
chunks. The window is evaluated per chunk, then adjusted using one summary row from each of the other chunks.
Chunk boundaries are sampled, which affects load balancing but not the results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from orderflow.functions.basic import as_column
from orderflow.operators.joins import lookup_join
from orderflow.sources.scratch import materialize

# Skew handling is not worth the overhead at or below this total row count.
FEW_ROWS = 20_000

_CHUNK_COLUMN = "_chunk"
_WHOLE = "_whole"
# Random boundaries produce uneven chunk sizes; assigning several chunks per task balances the load.
_CHUNKS_PER_TASK = 8
# A key is hot once it has about half as many rows as an average task.
_MIN_BOUNDARIES = _CHUNKS_PER_TASK // 2
# Caps the number of boundaries and chunk summaries, and therefore the size of every broadcast.
_MAX_CHUNKS = 65_536


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` (null-safe) and sorted within each group by ``order``, ascending.

    Ties in ``order`` are broken arbitrarily. Create an instance with ``of``, add columns with
    ``previous``, ``following`` and ``running_totals``, and get the resulting DataFrame with ``rows``.
    """

    keys: Sequence[str]
    order: Sequence[str]
    plain: DataFrame | None
    hot: DataFrame | None = None
    has_windows: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Detect hot keys and split them into chunks. ``rows`` is scanned repeatedly, so it should be cheap to read.

        If ``keys`` is empty, all rows form a single group.
        """
        is_global_window = not keys
        if is_global_window:
            # Always zero, but not a literal: Spark would plan a join on a literal as a nested loop join.
            rows = rows.withColumn(_WHOLE, pmod(F.hash(*order), lit(1)))
            keys = [_WHOLE]
        with_sort_key = rows.withColumn("_place", struct(*order))
        boundaries, max_boundaries = _find_chunk_boundaries(
            with_sort_key.select(*keys, "_place"), keys
        )
        if not max_boundaries:
            return cls(keys, order, rows)
        unskewed = (
            None
            if is_global_window
            else lookup_join(rows, broadcast(boundaries), keys, "left_anti")
        )
        return cls(
            keys,
            order,
            unskewed,
            _with_chunk_id(
                lookup_join(with_sort_key, broadcast(boundaries), keys), max_boundaries
            ),
        )

    def rows(self) -> DataFrame:
        """Return the rows with all columns added so far."""
        dfs = [df.drop(_CHUNK_COLUMN, _WHOLE) for df in (self.plain, self.hot) if df]
        return dfs[0].unionByName(dfs[1]) if len(dfs) > 1 else dfs[0]

    def where(self, condition: Column | str) -> "OrderedGroups":
        """Filter by ``condition``; subsequent operations apply only to matching rows."""
        unskewed, hot = (df and df.where(condition) for df in (self.plain, self.hot))
        return replace(self, plain=unskewed, hot=hot)

    def previous(self, name: str, value: Column | str) -> "OrderedGroups":
        """Add the last non-null ``value`` from the preceding rows in the group."""
        return self._add(
            {name: value},
            look=lambda column, window: last(column, ignorenulls=True).over(
                _preceding_rows(window)
            ),
            summarize=lambda column, sort_key: max_by(
                column, when(column.isNotNull(), sort_key)
            ),
            combine=lambda current, within_chunk, cross_chunk: coalesce(
                within_chunk, cross_chunk
            ),
        )

    def following(self, name: str, value: Column | str) -> "OrderedGroups":
        """Add ``value`` from the next row in the group. ``value`` must be non-null."""
        return self._add(
            {name: value},
            look=lambda column, window: lead(column).over(window),
            summarize=min_by,
            combine=lambda current, within_chunk, cross_chunk: coalesce(
                within_chunk, cross_chunk
            ),
        )

    def running_totals(self, **values: Column | str) -> "OrderedGroups":
        """Add each value's cumulative sum within the group, including the current row. Values must be non-null."""
        return self._add(
            values,
            look=lambda column, window: F.sum(column).over(_preceding_rows(window)),
            summarize=lambda column, sort_key: F.sum(column),
            combine=lambda current, within_chunk, cross_chunk: current
            + zeroifnull(within_chunk)
            + zeroifnull(cross_chunk),
        )

    def _add(
        self,
        values: Mapping[str, Column | str],
        look: Callable[[Column, WindowSpec], Column],
        summarize: Callable[[Column, Column], Column],
        combine: Callable[[Column, Column, Column], Column],
    ) -> "OrderedGroups":
        """Apply the window function ``look`` within chunks and across chunk summaries, then ``combine`` the results."""
        values = {name: as_column(value) for name, value in values.items()}

        def add_window_columns(
            rows: DataFrame,
            partition_keys: Sequence[str],
            get_cross_chunk: Callable[[str], Column],
        ) -> DataFrame:
            window = Window.partitionBy(*partition_keys).orderBy(*self.order)
            new_columns = {
                name: combine(value, look(value, window), get_cross_chunk(name))
                for name, value in values.items()
            }
            return rows.withColumns(new_columns).drop("_outside")

        unskewed = self.plain and add_window_columns(
            self.plain, self.keys, lambda name: lit(None)
        )
        hot = self.hot
        if hot:
            # Hot rows are read twice, so without materializing, the query plan would double with each chained window.
            hot = materialize(hot) if self.has_windows else hot
            chunk_keys = [*self.keys, _CHUNK_COLUMN]
            cross_chunk_window = Window.partitionBy(*self.keys).orderBy(_CHUNK_COLUMN)
            summary_columns = [
                look(summarize(value, struct(*self.order)), cross_chunk_window).alias(
                    name
                )
                for name, value in values.items()
            ]
            summaries = hot.groupBy(*chunk_keys).agg(
                struct(*summary_columns).alias("_outside")
            )
            hot = add_window_columns(
                lookup_join(hot, broadcast(summaries), chunk_keys, "left"),
                chunk_keys,
                col("_outside").getField,
            )
        return replace(self, plain=unskewed, hot=hot, has_windows=True)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _find_chunk_boundaries(
    sort_keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return the sorted chunk boundaries for each hot key and the maximum boundary count of any key.

    Every sampled row is a boundary, so tasks sort only a key's boundaries rather than all its rows. The boundaries
    are materialized to keep them consistent across plan branches and task retries.
    """
    row_count = sort_keys_df.count()
    if row_count <= FEW_ROWS:
        return None, 0
    num_chunks = min(
        _CHUNKS_PER_TASK
        * int(sort_keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_CHUNKS,
    )
    boundaries = materialize(
        sort_keys_df.sample(fraction=min(1.0, num_chunks / row_count), seed=0)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_place")).alias("_cuts"))
        .where(size("_cuts") >= _MIN_BOUNDARIES)
    )
    return boundaries, max(
        (count for (count,) in boundaries.select(size("_cuts")).collect()), default=0
    )


def _with_chunk_id(rows: DataFrame, max_boundaries: int) -> DataFrame:
    """Replace ``_place`` and ``_cuts`` with a chunk id: the number of boundaries at or before the row's sort key.

    Uses a binary search unrolled into one projection per step, which, unlike a higher-order function, supports codegen.
    """
    rows = rows.withColumn(_CHUNK_COLUMN, lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        candidate_id = f"{_CHUNK_COLUMN} + {1 << power}"
        rows = rows.withColumn(
            _CHUNK_COLUMN,
            expr(
                f"IF(get(_cuts, {candidate_id} - 1) <= _place, {candidate_id}, {_CHUNK_COLUMN})"
            ),
        )
    # The explode acts as an optimizer barrier. Without it, Spark would inline the projections when planning a join
    # or filter on the chunk id, tripling the expression size at each step.
    return rows.drop("_cuts", "_place").withColumn(
        _CHUNK_COLUMN, explode(array(_CHUNK_COLUMN))
    )
