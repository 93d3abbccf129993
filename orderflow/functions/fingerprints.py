"""128-bit fingerprints for cheaply comparing wide rows and groups of rows.

The hashes are non-cryptographic: they distinguish ordinary business data but do not resist deliberate collisions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, struct, xxhash64


def _hash_halves(columns: tuple[Column | str, ...]) -> dict[str, Column]:
    # Spark's hash functions skip nulls, so (1, null) and (null, 1) would collide without the null flags.
    hash_inputs = [part for column in columns for part in (isnull(column), column)]
    return {half: xxhash64(lit(half), *hash_inputs) for half in ("high", "low")}


def row_fingerprint(*columns: Column | str) -> Column:
    """Return a null-safe fingerprint that matches for rows with equal values."""
    return struct(
        *[hash_col.alias(name) for name, hash_col in _hash_halves(columns).items()]
    )


def group_fingerprint(*columns: Column | str) -> Column:
    """Aggregate a group into an order-independent fingerprint of its rows, counting duplicates.

    Summing the hashes allows partial aggregation before the shuffle, so no task has to hold an entire group.
    """
    return struct(
        *[
            F.sum(hash_col.cast("decimal(20,0)")).alias(name)
            for name, hash_col in _hash_halves(columns).items()
        ]
    )
