"""Table partitioning schemes that limit rewrites to the affected partitions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

ORDERS_PER_BLOCK_SETTING = "spark.orderflow.ordersPerBlock"
DEFAULT_ORDERS_PER_BLOCK = 100_000
# Number of blocks after which order numbers and line numbers, respectively, wrap around.
_BLOCK_COUNTS = (1024, 64)
_WRITERS_PER_FOLDER = 8


@dataclass(frozen=True)
class Partitioning:
    """A scheme that assigns each row to the partition folder ``<name>=<value of expression>``.

    The expression must have low cardinality, never be null, and need no escaping in a path. With ``sort_by``,
    each partition is written by several tasks, whose files are sorted by those columns. Without ``shuffle``,
    every task writes a file to every partition, which suits schemes with only two or three values.
    With ``shown``, the partition column is exposed in the catalog, and filters on it prune partitions.
    """

    name: str
    expression: str
    sort_by: Sequence[str] = ()
    shuffle: bool = True
    shown: bool = False

    def value_of(self, folder: str) -> str | None:
        """Return a folder's partition value, or None if it was not written with this scheme."""
        name, _, value = folder.rsplit("/", 1)[-1].partition("=")
        return value if name == self.name else None

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column and shuffle for writing. Spark splits large partitions further."""
        df = df.withColumn(self.name, F.expr(self.expression))
        if not self.shuffle:
            return df
        if not self.sort_by:
            return df.hint("rebalance", self.name)
        salted_df = df.withColumn(
            "_writer", pmod(xxhash64(*self.sort_by), lit(_WRITERS_PER_FOLDER))
        )
        rebalanced_df = salted_df.hint("rebalance", self.name, "_writer").drop(
            "_writer"
        )
        return rebalanced_df.sortWithinPartitions(self.name, *self.sort_by)

    def folders_for(self, df: DataFrame, folders: Sequence[str]) -> list[str]:
        """Prune ``folders`` to those that may hold rows in the same partitions as ``df``.

        A folder that was not written with this scheme may hold any row, so it is never pruned.
        """
        if not any(map(self.value_of, folders)):
            return list(folders)
        partition_values = {
            None,
            *(
                str(value)
                for (value,) in df.select(F.expr(self.expression)).distinct().collect()
            ),
        }
        return [
            folder for folder in folders if self.value_of(folder) in partition_values
        ]


def order_block_partitioning(
    spark: SparkSession, key_columns: Sequence[str]
) -> Partitioning:
    """Partition by blocks of consecutive order numbers (first key column), then line numbers (second, if given).

    A correction can change a line's date but never its key, so a line never moves between partitions. Order
    numbers increase over time, as do the line numbers of a standing order such as counter sales, so a day's
    changes touch few partitions. Block numbers wrap around, which bounds the partition count. The block size
    is part of the partition column name: after it changes, the next write repartitions the table.
    """
    block_size = int(
        spark.conf.get(ORDERS_PER_BLOCK_SETTING, str(DEFAULT_ORDERS_PER_BLOCK))
    )
    block_exprs = [
        f"pmod(zeroifnull({column}) div {block_size}, {count})"
        for column, count in zip(key_columns, _BLOCK_COUNTS)
    ]
    return Partitioning(
        f"block_of_{block_size}",
        " || '_' || ".join(f"string({expr})" for expr in block_exprs),
        key_columns,
    )
