"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The rows of a group are the leaves of a tree, in order of their ids; every 16
consecutive nodes have their common digest as parent, up to one node a group.
These nodes, in order of the groups, are the leaves of one more tree, whose
last node stands for the whole dataset.  With its siblings on the way there,
any row can be checked against that root without the other rows.

Nodes carry their place in their tree, so a run of siblings is a window of at
most 16 rows and a large group is no harder than a small one.  Each level is
written before the next is built; it has a sixteenth of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.operators.ordered import running_sums
from tabprep.session import materialize, work_dir
from tabprep.sources.lookup import lookup_join

#: Nodes that share a parent.
WIDTH = 16
#: What a document's digest covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256, as lower-case hex, of the values: ``-`` for null, else byte count, colon and text."""
    texts = [v.cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along its ``path`` of siblings."""
    return F.aggregate(path, digest, lambda below, level: F.sha2(F.concat(level["before"], below, level["after"]), 256))


def siblings(path: Column) -> Column:
    """All sibling digests of a path, from the leaf to the root and left to right, as one text."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each node's ``place`` in its ``tree``, from 0, and the ``size`` of that tree."""
    counted = running_sums(nodes.withColumn("one", F.lit(1).cast("long")), ["tree"], [F.col(c) for c in order], {"one": "place"})
    sizes = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    return lookup_join(counted.withColumn("place", F.col("place") - 1).drop("one"), sizes, ["tree"])


def climb(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add to every node its ``path`` of siblings and what else ``finish`` adds to the last node of its tree.

    ``nodes`` has ``tree``, ``place``, ``size``, ``digest`` and any other columns.
    """
    if nodes.where("size > 1").isEmpty():
        return finish(nodes)
    slot, run = F.col("place") % WIDTH, F.floor(F.col("place") / WIDTH)
    length = F.least(F.lit(WIDTH), F.col("size") - F.col("run") * WIDTH)
    window = Window.partitionBy("tree", "run").orderBy("place")
    before = [F.when(slot >= k, F.lag("digest", k).over(window)) for k in range(WIDTH - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("digest", k).over(window)) for k in range(1, WIDTH)]
    level = F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))
    runs = nodes.withColumn("run", run).withColumn("level", level)

    alone = F.col("size") == 1
    parents = runs.where(slot == 0).select(
        "tree",
        F.col("run").alias("place"),
        F.ceil(F.col("size") / WIDTH).alias("size"),
        F.when(alone, F.col("digest")).otherwise(F.sha2(F.concat("digest", "level.after"), 256)).alias("digest"),
    )
    above = climb(materialize(parents), finish).drop("size", "digest")
    above = above.withColumnsRenamed({"place": "run", "path": "upper"})
    path = F.when(alone, F.col("upper")).otherwise(F.concat(F.array("level"), "upper"))
    return runs.join(above, ["tree", "run"]).withColumn("path", path).drop("run", "level", "upper")


def proofs(leaves: DataFrame) -> DataFrame:
    """Add ``subroot`` (of the leaf's group), ``root`` and ``path`` to ``leaves``.

    ``leaves`` has ``group``, ``id``, ``digest`` and any other columns; it is read several times.
    Each group is one tree, the null group first, the others in the order of their UTF-8 text.
    In it, leaves follow their ids, those without one first, and equal ids their digests.
    """

    def finish(last: DataFrame) -> DataFrame:
        no_path = F.array().cast("array<struct<before:string,after:string>>")
        return last.withColumn("root", F.col("digest")).withColumn("path", no_path)

    def join_groups(last: DataFrame) -> DataFrame:
        tops = materialize(last.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"))
        whole = climb(placed(tops, ["name"]), finish)
        return last.join(whole.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "path"), "tree")

    name = F.coalesce(F.concat(F.lit("."), F.col("group").cast("string")), F.lit(""))
    return climb(placed(leaves.withColumn("tree", name), ["id", "digest"]), join_groups).drop("tree", "place", "size")


def document_proofs(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """The manifest of ``docs``, a tree for each source, and a check of every row against it.

    ``received`` is the text that arrived for a row, where that may differ from ``text``; the
    row's digest is then made anew from it and led to the root along the original siblings.
    Columns: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of all siblings on
    the way to the root), ``folded_root`` and ``verified``: whether it is the root.

    Null values are told apart from empty ones.  Equal rows are separate leaves with equal
    digests.  Columns other than :data:`COVERED` are neither covered nor returned; an empty
    table has no root and gives no rows.
    """
    columns = {c: F.col(c) for c in COVERED}
    arrived = columns if received is None else columns | {"text": received}
    path = f"{work_dir(docs.sparkSession, 'manifest')}/leaves"
    docs.select(
        F.col("source").alias("group"),
        F.col("doc_id").alias("id"),
        row_digest(list(columns.values())).alias("digest"),
        row_digest(list(arrived.values())).alias("arrived"),
    ).write.parquet(path)
    proved = proofs(docs.sparkSession.read.parquet(path))
    return proved.select(
        F.col("id").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
        fold(F.col("arrived"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
