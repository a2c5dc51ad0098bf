"""Repeated lookups of a few keys in a large static table, such as from streaming micro-batches.

A join would scan the whole table each time. Instead, the table is written once in small hash partitions. Each batch
prunes to the partitions containing its keys, and a Bloom filter drops non-matching rows before any shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from earshot.operators.bloom import bloom_prefilter
from earshot.scratch import new_scratch_path
from earshot.session import estimate_size_bytes, is_broadcast_size

PAGE_BYTES = 4 << 20

# Caps the directories to list and the partition IDs collected per batch. Beyond this, partitions grow instead.
_MAX_PAGES = 65_536


class PartitionedLookup:
    """A table hash-partitioned by ``key`` into pages of about ``page_bytes``. Broadcastable tables are left as is."""

    def __init__(self, rows: DataFrame, key: str, page_bytes: int = PAGE_BYTES):
        self._rows = rows
        self._key = key
        self._is_paged = not is_broadcast_size(rows)
        self._page = pmod(
            xxhash64(key),
            lit(min(estimate_size_bytes(rows) // page_bytes + 1, _MAX_PAGES)),
        )
        if self._is_paged:
            partitioned = rows.withColumn("_page", self._page)
            path = new_scratch_path(rows.sparkSession)
            partitioned.hint("rebalance", "_page").write.partitionBy("_page").parquet(
                path
            )
            self._rows = rows.sparkSession.read.schema(partitioned.schema).parquet(path)

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows matching the single-column ``keys``, reading at most one partition per key."""
        if not self._is_paged:
            return self._rows
        lookup_keys = keys.select(
            keys[0].try_cast(self._rows.schema[self._key].dataType).alias(self._key)
        ).dropna()
        key_counts = dict(lookup_keys.distinct().groupBy(self._page).count().collect())
        pruned = self._rows.filter(
            f"_page in ({', '.join(map(str, key_counts)) or 'null'})"
        ).drop("_page")
        return bloom_prefilter(pruned, lookup_keys, sum(key_counts.values()))
