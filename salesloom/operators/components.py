"""Connected components by alternating large-star and small-star steps.

Links are kept as (child, parent) rows with parent < child.  A large-star
step hangs every larger neighbour of a node on the node's least neighbour;
a small-star step does the same for its smaller neighbours.  Both keep the
components and shorten paths, so the links become one star per component
after a number of rounds that grows with the logarithm of the longest
path, not with the path itself.

Each step is one partial aggregation and one join on the node, which
adaptive execution splits when a hub holds many links.  The links are
checkpointed every round to the session's shared checkpoint folder, so a
lost executor costs one round at most.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.sources.warehouse import checkpoint_root


def _hang_on_least(neighbours: DataFrame, keep_larger: bool) -> DataFrame:
    """Hang neighbours on the least node of each neighbourhood."""
    least = neighbours.groupBy("child").agg(F.min("parent").alias("least"))
    joined = neighbours.join(least, "child")
    if keep_larger:
        return joined.where(F.col("parent") > F.col("child")).select(
            F.col("parent").alias("child"), F.least("child", "least").alias("parent"))
    moved = joined.where(F.col("parent") > F.col("least")).select(
        F.col("parent").alias("child"), F.col("least").alias("parent"))
    return moved.unionByName(least.select("child", F.col("least").alias("parent")))


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b), in any direction and with repeats, to (node,
    component): every node that has a link to another node, with the least
    node of its component.  Links with a NULL end or to the node itself
    are ignored."""
    checkpoint_root(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
        larger = _hang_on_least(both, keep_larger=True).distinct()
        edges = _hang_on_least(larger, keep_larger=False).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("parent").alias("node")).distinct()
    return (edges.select(F.col("child").alias("node"), F.col("parent").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))


def min_label_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``labels`` (node, label) and ``edges`` (node, attr) to the final
    (node, label): nodes that share an attribute are linked, and each node
    gets the least initial label in its component."""
    first = edges.groupBy("attr").agg(F.min("node").alias("a"))
    links = edges.join(first, "attr").select("a", F.col("node").alias("b"))
    component = connected_components(links)
    named = labels.join(component, "node", "left").select(
        "node", "label", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("label").alias("label"))
    return named.select("node", "component").join(least, "component").select("node", "label")
