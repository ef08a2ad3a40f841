"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the nodes of ``links`` (``a``, ``b``).

    Every node takes the smallest label among its neighbours, then the label
    of that label, until nothing changes; chains shrink by half each time.
    Each state is written to the shared folder, so a lost executor costs one step.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    edges = kept(both, "edges")
    labels = kept(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "node"), "0")
    step = 0
    while True:
        step += 1
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        above = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        new = lower.join(above, "component").select("node", F.least("component", "above").alias("component"), "old")
        labels = kept(new, str(step))
        if labels.where("component <> old").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
