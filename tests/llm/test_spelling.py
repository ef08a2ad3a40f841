import random

import pytest
from pyspark.sql import functions as F

from tabprep.llm.spelling import letter_set, lower_ascii, near_words, occurrences, pivots, spelling_variants
from tests.llm.rows import documents


def edits(word, letters):
    """All texts that differ from the word by one edit."""
    cuts = range(len(word) + 1)
    made = {word[:i] + c + word[i:] for i in cuts for c in letters}
    made |= {word[:i] + word[i + 1 :] for i in cuts} | {word[:i] + c + word[i + 1 :] for i in cuts[:-1] for c in letters}
    return made - {word}


def expected(counts, factor=10):
    letters = set("".join(counts))
    near = {w: [v for v in edits(w, letters) if v in counts] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= factor * counts[w]:
            form[w] = best
    rows = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None))
    return rows


def made_up_words(seed, letters, n):
    """Random words, with misspelt copies of them, made up for this test."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(7, 12))) for _ in range(n)]
    for w in words[:]:
        for _ in range(rng.randint(0, 4)):
            w = rng.choice(sorted(edits(w, letters)))
            words.append(w)
    return {w: rng.choice([2, 3, 20, 30, 30, 300, 4000]) for w in words if len(w) >= 7}


@pytest.mark.parametrize("letters", ["ab", "abcdeé", "abcdefghijklmnopqrstuvwxyzÀ"])
def test_variants_match_trying_every_edit(spark, letters):
    counts = made_up_words(len(letters), letters, 120)
    found = spark.createDataFrame(list(counts.items()), "word string, n int").selectExpr("explode(array_repeat(word, n)) AS word")
    assert {tuple(r) for r in spelling_variants(found).collect()} == expected(counts)


def test_pairs_without_counts_and_very_long_words(spark):
    words = ["a" * 5000, "a" * 5001, "a" * 4000, "abcdefgh" * 600, "abcdefgh" * 599 + "abcdefgx", "wxyz", "wxy\U0001f600z"]
    got = {tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(words[i], words[j]) for i, j in [(0, 1), (1, 0), (3, 4), (4, 3), (5, 6), (6, 5)]}


def test_pivots_lie_apart_and_are_rare_with_the_letters_beside_them():
    counts = {"ab": 5, "bc": 1, "cd": 2, "de": 9, "ef": 4, "fg": 8}
    assert pivots("abcdefg", counts) == (1, 3, [0, 1, 2, 3, 4, 5])
    assert pivots("abcdefg", counts | {"de": 900}) == (2, 4, [1, 2, 4])


def test_one_edit_changes_two_letter_bits_at_most():
    for word in ["aabbcab", "ÀÉéàabc", "wxyzwxy"]:
        assert all((letter_set(word) ^ letter_set(other)).bit_count() <= 2 for other in edits(word, "abzÀé"))


def test_words_of_whole_texts(spark):
    rows = [(1, "Straße ÉCOLES x" + "yY" * 4 + "-Abcdefg1"), (2, None), (3, ""), (4, "short words only")]
    got = {tuple(r) for r in occurrences(documents(spark, rows)).collect()}
    assert got == {(1, "x" + "y" * 8), (1, "abcdefg")}
    assert documents(spark, [(1, "ÉCOLE Ab")]).select(lower_ascii(F.col("text"))).first()[0] == "École ab"
    long_text = " ".join(["repeated"] * 30_000)
    assert occurrences(documents(spark, [(1, long_text)])).count() == 30_000


def test_no_words_and_clashing_columns(spark):
    schema = "doc_id long, text string, word int, `a.b` int"
    assert spelling_variants(occurrences(documents(spark, [], schema))).count() == 0
    got = spelling_variants(occurrences(documents(spark, [(1, "nothing nothing", 3, 4), (1, "nothing nothing", 3, 4)], schema)))
    assert [tuple(r) for r in got.collect()] == [("nothing", None, "nothing", 4, 0, None)]


@pytest.mark.parametrize("wrong", [{"shortest": 3}, {"factor": 1}])
def test_refuses_settings_that_cannot_work(spark, wrong):
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word string"), **wrong)
