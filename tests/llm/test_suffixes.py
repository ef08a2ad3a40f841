import random
from collections import Counter

import numpy as np
import pytest

from tabprep.llm.suffixes import _dealt_windows, repeated_passages
from tests.llm.rows import documents, texts_with_copies


def expected(rows, length, first=False):
    """Judge every window of every text by comparing it with all others."""
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    seen = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    met, found = set(), {}
    for doc_id in sorted(texts):
        text, gone = texts[doc_id], set()
        for i in range(len(text) - length + 1):
            window = text[i : i + length]
            if (window in met) if first else (seen[window] > 1):
                gone.update(range(i, i + length))
            met.add(window)
        spans = sum(i - 1 not in gone for i in gone)
        found[doc_id] = (len(text), len(gone), spans, bytes(c for i, c in enumerate(text) if i not in gone))
    return found


def result(df):
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in df.collect()}


@pytest.mark.parametrize(("length", "batches", "first"), [(40, 1, False), (60, 5, False), (25, 4, True), (200, 3, False)])
def test_cuts_what_brute_force_cuts(spark, length, batches, first):
    rows = texts_with_copies()
    got = result(repeated_passages(documents(spark, rows), length, batches, first))
    assert got == expected(rows, length, first)


def test_edits_inside_copies(spark):
    rng = random.Random(1)
    base = "".join(rng.choices("ab ", k=900))
    rows = [(i, base[: 97 * i] + str(i) + base[97 * i :]) for i in range(9)]
    assert result(repeated_passages(documents(spark, rows), 30, 3)) == expected(rows, 30)


def test_whole_characters_stay_readable(spark):
    rows = [(1, "x" + "éü" * 60 + "1"), (2, "yé" + "éü" * 60 + "è2")]
    cut = repeated_passages(documents(spark, rows), 31, 1, whole_characters=True).collect()
    assert all(bytes(r["kept"]).decode() and r["n_removed"] > 200 for r in cut)


def test_empty_table_clashing_columns_and_missing_ids(spark):
    schema = "doc_id long, text string, bucket string, kept int, rest string"
    assert repeated_passages(documents(spark, [], schema)).count() == 0
    rows = [(1, "a" * 300, "b", 1, None), (None, "a" * 300, "c", 2, "r"), (2, None, None, None, "z"), (2, None, None, None, "z")]
    got = repeated_passages(documents(spark, rows, schema)).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["n_removed"], r["rest"]["bucket"]) for r in got] == [(1, 300, "b"), (2, 0, None), (2, 0, None)]


@pytest.mark.parametrize("first", [False, True])
def test_common_passage_that_goes_on_differently(spark, first):
    rng = random.Random(3)
    passage = "".join(rng.choices("abcdef ", k=90))
    rows = [(i, "".join(rng.choices("abcdef ", k=i % 50)) + passage + "".join(rng.choices("abcdef ", k=80))) for i in range(300)]
    assert result(repeated_passages(documents(spark, rows), 40, 2, first)) == expected(rows, 40, first)


def test_common_windows_are_merged_and_spread_over_tasks():
    common = np.random.default_rng(1).integers(0, 1 << 63, 80, dtype=np.uint64)
    dealt = _dealt_windows(np.repeat(np.arange(1000), 80), np.tile(common, 1000), 8)
    sizes = [len(x.as_py()) // 8 for x in dealt["hashes"]]
    assert sum(sizes) == 80 and max(sizes) < 40
    assert set(np.frombuffer(b"".join(x.as_py() for x in dealt["doc_id"]), "i8")) == {0}
