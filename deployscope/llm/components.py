"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deployscope.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """Group the nodes of ``links`` (a, b): one row (node, component) for each node.

    Each round every node joins its smallest neighbour and links between joined
    nodes fall away, until none is left. Node values should be hashes or alike:
    in random order a round leaves a fraction of the nodes, while a long chain
    in ascending order would shrink by one node a round. Minima are taken before
    the shuffle, so a node with very many links is no burden. Empty links give
    an empty table.
    """
    rounds: list[DataFrame] = []
    links = stored(links.where("a <> b"), "links")
    while links.limit(1).count():
        both = links.union(links.select("b", "a"))
        joined = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                        .select("node", F.least("node", "low").alias("target")), "joined")
        rounds.append(joined)
        links = stored(
            links.join(joined.toDF("a", "to_a"), "a").join(joined.toDF("b", "to_b"), "b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .where("a <> b").distinct(), "links")
    if not rounds:
        return links.toDF("node", "component")
    found = rounds.pop().toDF("node", "component")
    while rounds:
        later = found.toDF("target", "component")
        found = rounds.pop().join(later, "target", "left").select("node", F.coalesce("component", "target").alias("component"))
    return found
