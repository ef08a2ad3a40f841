"""The text operators against brute force, on texts made up for these tests."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_leaks
from tabprep.llm.decontamination import contamination
from tabprep.llm.near_duplicates import near_duplicate_groups
from tabprep.llm.passages import COVERS, without_earlier_passages
from tabprep.llm.toxicity import fit_sentence_model, score_toxicity
from tests.llm.rows import documents, texts_with_copies, words


def test_covers_reach_every_distance():
    for period, cover in COVERS.items():
        assert {(x - y) % period for x in cover for y in cover} == set(range(period))


@pytest.mark.parametrize("size", [3, 12, 50])
def test_passages_of_earlier_documents(spark, size):
    rows = texts_with_copies(7)
    first, expected = {}, {}
    for doc_id, text in sorted(rows):
        said, gone = (text or "").split(), set()
        for i in range(len(said) - size + 1):
            if first.setdefault(tuple(said[i : i + size]), doc_id) < doc_id:
                gone.update(range(i, i + size))
        expected[doc_id] = (len(said), len(gone), " ".join(w for i, w in enumerate(said) if i not in gone))
    got = without_earlier_passages(documents(spark, rows), size).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in got} == expected


@pytest.mark.parametrize("block", [200_000, 5])
def test_benchmark_phrases(spark, block):
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, 80, "aBc"))) for i in range(30)] + [(40, None), (41, "")]
    said = {i: re.findall(r"[0-9a-z]+", (t or "").lower()) for i, t in rows}
    items = [(k, " ".join(said[k][10 : 10 + n]).upper()) for k, n in ((1, 25), (2, 4), (3, 10), (4, 9))] + [(8, None), (9, "?!")]
    phrases = {}
    for k, text in items:
        own = re.findall(r"[0-9a-z]+", (text or "").lower())
        for i in range(max(len(own) - 9, 1) if own else 0):
            phrases.setdefault(tuple(own[i : i + 10]), set()).add(str(k))
    expected = {}
    for doc_id, own in said.items():
        hit, found = set(), set()
        for phrase, names in phrases.items():
            for i in range(len(own) - len(phrase) + 1):
                if tuple(own[i : i + len(phrase)]) == phrase:
                    hit.update(range(i, i + len(phrase)))
                    found |= names
        expected[doc_id] = (len(own), len(hit), sorted(found))
    got = contamination(documents(spark, rows), documents(spark, items, "item_id long, text string"), block=block).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got} == expected


def test_only_runs_of_ten_words_leak(spark, scratch):
    short, long = "one two three four five", "a b c d e f g h i j"
    greek, accents = "α β γ δ ε ζ η θ ι κ", "aéa béb céc déd eée"
    documents(spark, [(1, short), (2, long), (3, greek), (4, accents)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, [(1, f"{short} and {short}"), (2, f"so {long.upper()} then"), (3, long[:-2]), (4, greek), (5, f"{accents} {accents}")])
    assert {r["doc_id"] for r in drop_benchmark_leaks(spark, docs, scratch).collect()} == {1, 3, 5}


def test_proximity_matches_allow_inserted_words(spark):
    docs = documents(spark, [(1, "one two three x four five"), (2, "five four three two one")])
    items = documents(spark, [(7, "one two three four five")], "item_id long, text string")
    assert {r["doc_id"]: r["n_hit"] > 0 for r in contamination(docs, items, slop=1).collect()} == {1: True, 2: False}
    assert not any(r["n_hit"] for r in contamination(docs, items).collect())


def expected_groups(sets):
    """Smallest member of each text's group, by comparing all pairs."""
    group = {k: k for k in sets}
    for x, y in combinations(sorted(sets), 2):
        if group[x] != group[y] and sets[x] and sets[y] and 100 * len(sets[x] & sets[y]) >= 80 * len(sets[x] | sets[y]):
            low, high = sorted((group[x], group[y]))
            group = {k: low if g == high else g for k, g in group.items()}
    return group


def shingles(text):
    own = (text or "").lower().split()
    return {tuple(own[i : i + 5]) for i in range(max(len(own) - 4, 1))} if own else set()


def test_copies_with_an_added_paragraph_in_a_large_group(spark):
    rng = random.Random(6)
    base, rows = words(rng, 300), []
    for k in range(600):
        text = list(base)
        text[rng.randrange(300)] = f"edit{k}"
        rows.append((k, " ".join(text + words(rng, 45) if k % 10 == 9 else text)))
    sets = {k: shingles(t) for k, t in rows}
    got = near_duplicate_groups(documents(spark, rows), region=16).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == expected_groups(sets)


def test_copies_of_one_text_are_not_gathered_in_one_task(spark):
    rng = random.Random(8)
    copied, others = " ".join(words(rng, 30)), [" ".join(words(rng, 30)) for _ in range(20)]
    rows = [(k, others[k // 2 % 20] if k < 40 else copied) for k in range(4000)]
    groups = near_duplicate_groups(documents(spark, rows).repartition(4)).withColumn("task", F.spark_partition_id())
    got = groups.collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {k: min(k // 2 * 2, 40) for k in range(4000)}
    assert max(Counter(r["task"] for r in got).values()) < 2000


def test_near_duplicate_groups(spark):
    rng = random.Random(3)
    base = [words(rng, 90) for _ in range(4)]
    rows = []
    for k in range(120):
        text = list(base[k % 4])
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(len(text))] = "edit" + str(rng.randrange(10**6))
        rows.append((k, " ".join(text)))
    rows += [(200, None), (201, ""), (202, "two words"), (203, "Two  WORDS"), (204, rows[0][1])]

    sets = {k: shingles(t) for k, t in rows}
    group = expected_groups(sets)
    got = near_duplicate_groups(documents(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {k: (len(sets[k]), group[k]) for k in sets}


def test_toxic_sentences_are_found_from_document_labels(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for k in range(300):
        sentences = [" ".join(words(rng, 8)) for _ in range(6)]
        if k % 5 == 0:
            sentences[rng.randrange(6)] += " " + rng.choice(["nastyword", "vileword"])
        rows.append((k, ". ".join(sentences)))
        labels.append((k, int(k % 5 == 0)))
    docs = documents(spark, [*rows, (900, None), (901, "")])
    model = fit_sentence_model(docs, documents(spark, labels[:200], "doc_id long, toxic int"))
    got = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    assert all((got[k]["score"] >= 0.7) == bool(y) for k, y in labels[200:])
    assert all("word" in s for r in got.values() for s in r["sentences"])
    assert got[900]["score"] < 0.1 and got[901]["score"] < 0.1


def test_empty_tables(spark):
    docs, items = documents(spark, []), documents(spark, [], "item_id long, text string")
    assert without_earlier_passages(docs).count() == 0
    assert contamination(docs, items).count() == 0
    assert near_duplicate_groups(docs).count() == 0
    model = fit_sentence_model(docs, documents(spark, [], "doc_id long, toxic int"))
    assert score_toxicity(docs, model).count() == 0
