"""Connected components, and customers linked by shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the undirected edges ``(a, b)``; the root is the smallest node reachable.

    Alternates two steps until the edges no longer change: every node first
    links its larger neighbours, then its smaller ones, to the smallest
    neighbour it knows.  Both keep components whole and turn them into stars, in
    a number of rounds that grows with the logarithm of a component's diameter.
    The smallest neighbours are checkpointed before they are joined, so Spark
    can split the neighbours of a node that has very many.
    """
    def relink(links: DataFrame) -> DataFrame:
        """Links point from ``a`` to ``b``; ``a``'s neighbours get its smallest one, or ``a`` itself if smaller."""
        smallest = links.groupBy("a").agg(F.min("b").alias("least")).checkpoint()
        return links.join(smallest, "a")

    def sign(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    stars = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while (now := sign(stars)) != before:
        before = now
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outward = (relink(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
                   .distinct().checkpoint())
        inward = relink(outward)
        stars = (inward.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(inward.select("a", F.col("least").alias("b"))).distinct().checkpoint())
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(stars.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct())


def device_sharing_rings(tx: DataFrame, min_size: int = 2) -> DataFrame:
    """``(customer_id, ring_id, ring_size)`` for customers in rings of at least ``min_size``.

    Each customer is linked to the smallest customer of every device they use,
    which connects all customers of a device without pairing them.  A ring's
    label is its smallest customer id.
    """
    fp = F.col("device_fingerprint")
    uses = (tx.where(fp.isNotNull() & (fp != "") & F.col("customer_id").isNotNull())
            .select("customer_id", F.col("device_fingerprint").alias("device")).distinct().checkpoint())
    first = uses.groupBy("device").agg(F.min("customer_id").alias("b")).checkpoint()
    linked = connected_components(uses.join(first, "device").select(F.col("customer_id").alias("a"), "b"))
    labels = (uses.select("customer_id").distinct().join(linked.withColumnRenamed("node", "customer_id"), "customer_id", "left")
              .select("customer_id", F.coalesce("root", "customer_id").alias("ring_id")))
    sizes = labels.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_size"))
    return (labels.join(sizes, "ring_id").where(F.col("ring_size") >= min_size)
            .select("customer_id", "ring_id", F.col("ring_size").cast("bigint")))
