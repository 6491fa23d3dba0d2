"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link, as ``node, component``.

    ``links`` has two columns of node ids; direction, repeats and self-links
    don't matter, and links with a null are ignored. Each round ties every
    node's neighbours to the smallest of them, which shortens paths until only
    stars are left; rounds grow with the logarithm of the graph's size. Links
    stay distributed and each round is checkpointed.
    """
    a, b = (F.col(name) for name in links.columns)
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where((a != b)).distinct().checkpoint()
    while True:
        either = pairs.unionAll(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = either.groupBy("high").agg(F.min("low").alias("lowest"))
        larger = (
            either.join(lowest, "high")
            .where("low > high")
            .select(F.col("low").alias("high"), F.least("lowest", "high").alias("low"))
            .distinct()
        )
        lowest = larger.groupBy("high").agg(F.min("low").alias("lowest"))
        smaller = larger.join(lowest, "high").where("low != lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        pairs = smaller.unionAll(lowest.select("high", F.col("lowest").alias("low"))).distinct().checkpoint()
        # In a forest of stars every node hangs on one other, which hangs on none.
        heads = pairs.groupBy("high").count()
        open_ends = pairs.select(F.col("low").alias("high")).distinct().join(heads, "high", "left_semi")
        if heads.where("count > 1").select("high").unionAll(open_ends).isEmpty():
            break
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(roots)
