"""Entity set expansion from seeds, by bootstrapping on the bipartite graph of lexical patterns and their instances.

Alternates between scoring patterns by their instances and instances by their patterns (Brin, 1998; Agichtein and
Gravano, 2000). The graph and scores are DataFrames of any size, and only built-in Spark functions are used.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from earshot.operators.hot_keys import join_evenly
from earshot.scratch import materialize, materialize_with_aggregates


class BootstrapResult(NamedTuple):
    """The trusted ``patterns`` and newly discovered ``instances``, each with its kind and confidence."""

    patterns: DataFrame
    instances: DataFrame


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrapping parameters.

    A pattern's support for a kind is the summed confidence of its distinct instances of that kind, so duplicate
    texts have no effect. Its confidence is the support divided by the sum of the support, instances of other kinds
    weighted by ``conflict_weight``, unlabeled instances weighted by ``unknown_weight``, and the smoothing term
    ``doubt``. Patterns that reach ``min_confidence`` are trusted. An instance inherits the kind and confidence of
    its best trusted pattern, unless the fraction of its patterns that are trusted is below ``min_trusted_share``.
    This filters out generic strings that occur in too many contexts to identify an entity.
    """

    min_confidence: float = 0.7
    conflict_weight: float = 2.0
    unknown_weight: float = 0.25
    doubt: float = 2.0
    min_trusted_share: float = 0.05
    max_rounds: int = 5

    def learn(self, edges: DataFrame, seeds: DataFrame) -> BootstrapResult:
        """Bootstrap from ``edges`` (pattern, instance) and ``seeds`` (instance, kind) until a round adds no instances.

        ``max_rounds`` limits semantic drift from the seeds. Rows with nulls and duplicate rows are dropped. Ties
        between kinds resolve to the first in sort order. The result is empty if there are no seeds or no edges.
        """
        if self.max_rounds < 1:
            raise ValueError("at least one round is needed")
        edges = materialize(edges.select("pattern", "instance").dropna().distinct())
        seeds = (
            seeds.select("instance", "kind")
            .dropna()
            .groupBy("instance")
            .agg(F.min("kind").alias("kind"))
        )
        labeled = seeds = materialize(seeds.withColumn("confidence", lit(1.0)))
        degrees = edges.groupBy("instance").agg(count("*").alias("n_patterns"))
        unlabeled = materialize(degrees.join(seeds, "instance", "left_anti"))
        # Prune early: most patterns have too few instances to be trusted even if all of them were seeds.
        sizes = edges.groupBy("pattern").agg(count("*").alias("n_instances"))
        candidates = sizes.filter(
            col("n_instances") / (col("n_instances") + self.doubt)
            >= self.min_confidence
        )
        graph = materialize(join_evenly(edges, materialize(candidates), "pattern"))
        n_previous = 0

        for _ in range(self.max_rounds):
            patterns = materialize(self._trusted_patterns(graph, labeled))
            instances, n_found = materialize_with_aggregates(
                self._reached_instances(graph, patterns, unlabeled), "count(*)"
            )
            if n_found <= n_previous:
                break
            labeled = seeds.unionByName(instances)
            n_previous = n_found
        return BootstrapResult(patterns, instances)

    def _trusted_patterns(self, graph: DataFrame, labeled: DataFrame) -> DataFrame:
        support = col("support")
        conflicting = expr("known - support")
        unlabeled = expr("n_instances - known")
        penalty = self.conflict_weight * conflicting + self.unknown_weight * unlabeled
        return (
            join_evenly(graph, labeled, "instance")
            .groupBy("pattern", "n_instances", "kind")
            # Sum as decimal so the result does not depend on row order.
            .agg(F.sum(col("confidence").cast("decimal(7, 6)")).alias("votes"))
            .groupBy("pattern", "n_instances")
            .agg(
                expr("min_by(kind, struct(-votes, kind)) as kind"),
                expr("double(max(votes)) as support"),
                expr("double(sum(votes)) as known"),
            )
            .select(
                "pattern",
                "kind",
                (support / (support + penalty + self.doubt)).alias("confidence"),
            )
            .filter(col("confidence") >= self.min_confidence)
        )

    def _reached_instances(
        self, graph: DataFrame, patterns: DataFrame, unlabeled: DataFrame
    ) -> DataFrame:
        return (
            join_evenly(graph, patterns, "pattern")
            .groupBy("instance")
            .agg(
                expr("min(struct(-confidence as loss, kind)) as best"),
                count("*").alias("n_trusted"),
            )
            .join(unlabeled, "instance")
            .filter(col("n_trusted") >= self.min_trusted_share * col("n_patterns"))
            .selectExpr("instance", "best.kind", "-best.loss as confidence")
        )
