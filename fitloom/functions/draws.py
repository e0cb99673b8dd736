"""Hash-based random values that are deterministic across retries, reruns and repartitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.columns import ColumnOrName, column


def portable_hash(*values: ColumnOrName) -> Column:
    """Return the first 32 bits of the MD5 of the ':'-joined values, reproducible outside Spark."""
    hash_input = F.concat_ws(":", *[column(value).cast("string") for value in values])
    return F.conv(F.substring(F.md5(hash_input), 1, 8), 16, 10).cast("long")


def uniform_draw(*ids: ColumnOrName, seed: int | str = 0) -> Column:
    """Return a uniform value in [0, 1) determined only by the seed and integer or string IDs."""
    return portable_hash(F.lit(seed), *ids) / float(2**32)


def random_block(*ids: ColumnOrName, blocks: int | Column, seed: int = 0) -> Column:
    """Hash rows uniformly into `blocks` buckets. Cheaper than `uniform_draw` but Spark-specific."""
    return F.pmod(F.xxhash64(F.lit(seed), *map(column, ids)), F.lit(blocks)).cast("int")
