"""A Parquet table with atomic, crash-safe upserts."""

from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from earshot import folders
from earshot.operators.ordering import first_per_group
from earshot.session import create_small_dataframe

# A layer's directory name and size in bytes.
Layer = tuple[str, int]


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key. Newer layers override older ones.

    An upsert appends a layer without reading existing rows. Above ``max_layers``, the newest layers are compacted.
    An older layer is included only once they total half its size, so the cost scales with the changes rather than
    the table size. A writer deletes its own layers one compaction after they are superseded, which gives readers
    time to finish. Superseded layers from earlier runs are left to a retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        max_layers: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.max_layers = max_layers
        self._made: dict[str, folders.ScratchFolder] = {}

    def version(self) -> int:
        """Return the version of the latest upsert, or -1 if the table does not exist yet."""
        return self._latest()[1]

    def read(self) -> DataFrame:
        """Read the current snapshot. Files are sorted by key, so key filters skip most Parquet pages."""
        return self._rows(self._latest()[2])

    def upsert(self, updates: DataFrame, version: int | None = None) -> None:
        """Insert or fully replace rows. Keys must be unique within ``updates``.

        Pass an increasing ``version`` to make retries idempotent: versions at or below the current one are skipped.
        """
        n_commits, current_version, current_layers = self._latest()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        layers = [*current_layers, self._write(updates)]
        if len(layers) > self.max_layers:
            for name in self._made.keys() - dict(layers):
                self._made.pop(name).remove()
            compact_from = len(layers) - 2
            while compact_from and layers[compact_from - 1][1] <= 2 * sum(
                size for _, size in layers[compact_from:]
            ):
                compact_from -= 1
            layers[compact_from:] = [
                self._write(self._rows(layers[compact_from:]).hint("rebalance"))
            ]
        folders.commit_json(
            self.spark, self._commit(n_commits), {"version": version, "layers": layers}
        )

    def _commit(self, commit_id: int) -> str:
        return f"{self.path}/_commits/{commit_id:012d}.json"

    def _latest(self) -> tuple[int, int, list[Layer]]:
        """Return the commit count and the latest version and layers, using binary search to avoid listing commits."""

        def is_missing(commit_id: int) -> bool:
            return not folders.exists(self.spark, self._commit(commit_id))

        n_commits = bisect_left(
            range(next(filter(is_missing, (2**n - 1 for n in count())))),
            True,
            key=is_missing,
        )
        if not n_commits:
            return 0, -1, []
        commit = folders.read_json(self.spark, self._commit(n_commits - 1))
        return n_commits, commit["version"], commit["layers"]

    def _write(self, df: DataFrame) -> Layer:
        folder = folders.ScratchFolder(self.spark, self.path, "layer")
        self._made[folder.name] = folder
        df.sortWithinPartitions(*self.key).write.parquet(folder.path)
        return folder.name, folders.size(self.spark, folder.path)

    def _rows(self, layers: Sequence[Layer]) -> DataFrame:
        """Merge layers into the latest row per key. The base layer holds most rows, so only the deltas are ranked."""
        scans = [
            self.spark.read.schema(self.schema).parquet(f"{self.path}/{name}")
            for name, _ in layers
        ]
        base, *deltas = scans or [create_small_dataframe(self.spark, [], self.schema)]
        if not deltas:
            return base
        changes = reduce(
            DataFrame.union,
            [layer.withColumn("_layer", lit(i)) for i, layer in enumerate(deltas)],
        )
        latest = first_per_group(changes, self.key, [desc("_layer")]).select(
            base.columns
        )
        return latest.unionByName(base.join(changes, self.key, "left_anti"))
