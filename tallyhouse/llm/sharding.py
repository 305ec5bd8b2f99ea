"""Assign rows to shards using Maglev consistent hashing.

See Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016). Each shard
has its own permutation of the slots in a prime-sized lookup table, and the shards take their next
free slot in round-robin order. Slot counts differ by at most one, and adding or removing a shard
moves little more than that shard's share of the rows. Row assignment uses only Spark built-ins.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import cycle, islice
from math import ceil, isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, posexplode, split, xxhash64

from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.files import unique_name
from tallyhouse.sources.scratch import output_folder

SHARDS = range(64)
# With at least 100 slots per shard, slot counts are balanced to within 1%.
TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 22


def build_lookup_table(shards: Iterable[int], size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard table, which depends only on the set of shards and the table size."""
    shards = sorted(set(shards))
    if not 0 < len(shards) <= size <= MAX_TABLE_SIZE:
        raise ValueError(f"need 1 to {size} shards and at most {MAX_TABLE_SIZE} slots")
    if size < 2 or any(size % divisor == 0 for divisor in range(2, isqrt(size) + 1)):
        raise ValueError(f"the table size must be prime, and {size} is not")
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle([(shard, _slot_permutation(shard, size)) for shard in shards])
    for shard, permutation in islice(round_robin, size):
        slot_to_shard[
            next(slot for slot in permutation if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def assign_shards(
    df: DataFrame,
    shards: Iterable[int] = SHARDS,
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add a ``shard`` column based on the hash of ``key``.

    Assignment depends only on the key, so large sources and heavily duplicated texts do not cause
    skew. Rows with equal keys, including null keys, go to the same shard. An existing ``shard``
    column is replaced, and empty input produces empty output.
    """
    slot_column = unique_name("slot")
    lookup_csv = lit(",".join(map(str, build_lookup_table(shards, table_size))))
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(split(lookup_csv, ",").cast("array<int>")).alias(
            slot_column, "shard"
        )
    )
    with_slots = df.withColumn(
        slot_column, pmod(xxhash64(key), lit(table_size)).cast("int")
    )
    return (
        with_slots.drop("shard")
        .join(broadcast(lookup_df), slot_column)
        .drop(slot_column)
    )


def write_shards(
    df: DataFrame,
    output_dir: str | None = None,
    shards: Iterable[int] = SHARDS,
    key: str = "doc_id",
) -> DataFrame:
    """Write rows to a new directory as Parquet partitioned by ``shard``, and read them back.

    If the session has more shuffle partitions than shards, multiple tasks write each shard.
    """
    spark, shards = df.sparkSession, list(shards)
    path = output_folder(spark, output_dir)
    n_partitions = shuffle_partitions(spark)
    sharded = assign_shards(df, shards, key)
    salt = pmod(F.hash(key), lit(ceil(n_partitions / len(shards))))
    sharded.repartition(n_partitions, "shard", salt).write.partitionBy("shard").parquet(
        path
    )
    return spark.read.schema(sharded.schema).parquet(path)


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Return the shard's slot order. Each slot appears once, as the stride is coprime to the size."""
    digest = sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    stride = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + i * stride) % size for i in range(size))
