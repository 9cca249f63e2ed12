"""Connected components of a large graph given as pairs of numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import staged


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a long, b long); a component is named by one of its nodes.

    Each round merges every node into its smallest neighbour and renames the
    ends of the remaining links, so the graph shrinks until no link is left.
    Nodes should be hashes or fingerprints: their order is then random along
    any path, and the number of rounds grows with its logarithm.  Every round
    is written to the shared folder.  Nothing but row counts reaches the driver.
    """
    links = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    steps = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = staged(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
                      .select("node", F.least("node", "to").alias("to")), "merges")
        steps.append(step)
        for end in ("a", "b"):
            links = links.join(step.withColumnsRenamed({"node": end, "to": "to_" + end}), end)
        links = staged(links.where("to_a <> to_b").select(F.greatest("to_a", "to_b").alias("a"), F.least("to_a", "to_b").alias("b"))
                       .distinct(), "links")
    if not steps:
        return links.selectExpr("a as node", "b as component")
    named = steps[0].withColumnRenamed("to", "component")
    for step in steps[1:]:
        named = (named.join(step.withColumnsRenamed({"node": "component"}), "component", "left")
                 .select("node", F.coalesce("to", "component").alias("component")))
    return named
