import hashlib

import pytest
from pyspark.sql import functions as F

from tabprep.llm.manifest import document_proofs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(leaves):
    """The root of a list of digests, and every leaf's runs with its slot in them."""
    nodes, ways, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for way, i in zip(ways, at):
            way.append((runs[i // 16], i % 16))
        at = [i // 16 for i in at]
        nodes = [h(*run) for run in runs]
    return nodes[0], ways


def expected(rows, received):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))):
        groups.setdefault(row[3], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    inner = {s: tree([leaf(*r) for r in groups[s]]) for s in names}
    root, tops = tree([inner[s][0] for s in names])
    found = []
    for name, top in zip(names, tops):
        for row, way in zip(groups[name], inner[name][1]):
            way = way + top
            folded = leaf(row[0], received(row), *row[2:])
            for run, slot in way:
                folded = h(*run[:slot], folded, *run[slot + 1 :])
            proof = h(*(node for run, slot in way for i, node in enumerate(run) if i != slot))
            found.append((row[0], leaf(*row), inner[name][0], root, proof, folded, folded == root))
    return sorted(found, key=repr)


def made_up(sizes):
    rows = [(i * 7 % 1000 + 1000 * g, f"Text {i}", "en", s, i) for g, (s, n) in enumerate(sizes) for i in range(n)]
    return rows


@pytest.mark.parametrize(
    "rows",
    [
        made_up([("web", 300), ("é", 17), (None, 16), ("", 1), ("z", 33), ("Z", 2)]),
        made_up([(f"s{i}", 1 + i % 3) for i in range(20)]),
        made_up([("only", 1)]),
        made_up([("a", 1), ("b", 1)]),
        # Nulls in every column, repeated rows, one id with two texts, a very long text.
        [(None, None, None, None, None)] * 2 + [(1, "A", "en", "s", 1)] * 18 + [(1, "B", None, "s", None), (2, "X" * 200_000, "", "s", 0)],
    ],
)
def test_digests_and_proofs_match_a_tree_built_in_memory(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    got = document_proofs(docs, changed).collect()

    def received(row):
        return row[1].lower() if row[0] is not None and row[0] % 5 == 0 and row[1] is not None else row[1]

    assert sorted((tuple(r) for r in got), key=repr) == expected(rows, received)


def test_empty_table_clashing_columns_and_untouched_rows(spark):
    more = SCHEMA + ", digest int, path string, `a.b` int"
    assert document_proofs(spark.createDataFrame([], more)).count() == 0
    rows = [(*r, 1, "p", None) for r in made_up([("s", 20), ("t", 3)])]
    got = document_proofs(spark.createDataFrame(rows, more)).collect()
    assert len(got) == 23 and all(r["verified"] for r in got)
