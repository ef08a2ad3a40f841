"""Near duplicates among documents that share a long template; all texts are made up for the tests."""

import random

from tabprep.llm.crowds import meetings
from tabprep.llm.near_duplicates import near_duplicate_groups

from .rows import documents


def test_no_pair_is_lost_among_documents_that_share_a_template(spark):
    rng = random.Random(1)

    def fresh(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    template, rows = [f"t{i}" for i in range(176)], []
    for k in range(0, 3000, 2):
        own = fresh(24)
        rows.append((k, " ".join(template + own)))
        rows.append((k + 1, " ".join(template + own[:12] + fresh(9) + own[21:])))
    # Pairs have a similarity of 0.88, all others 0.78.
    got = near_duplicate_groups(documents(spark, rows).repartition(4), percent=86, region=64).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {k: k // 2 * 2 for k in range(3000)}


def test_documents_of_a_frequent_key_meet_in_blocks(spark):
    rows = [(1, k, k % 7, k % 10 == 0) for k in range(100)]  # more than fit one region
    rows += [(2, 3, 3, True), (2, 4, 4, False), (5, 3, 3, False), (5, 4, 4, True)]  # two keys, same documents
    rows += [(3, 8, 1, True), (3, 15, 1, True)]  # linked already
    rows += [(4, 20, 6, False), (4, 21, 0, False)]  # not similar enough by size
    regions: dict[int, set[int]] = {}
    for doc_id, region in meetings(documents(spark, rows, "key long, doc_id long, component long, short boolean"), 20).collect():
        regions.setdefault(region, set()).add(doc_id)
    together = [frozenset(x) for x in regions.values()]
    assert together.count(frozenset({3, 4})) == 1
    assert all(any({a, z} <= x for x in together) for a in range(0, 100, 10) for z in range(100))
    assert max(map(len, together)) < 40
    assert not any(x == {8, 15} or x == {20, 21} for x in together)
