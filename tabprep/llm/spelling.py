"""Groups of spelling variants: words one letter apart, the rare one read as the common one.

Words that differ by a single edit are found through pivotal grams.  All
letter pairs of the vocabulary are ordered by how many words hold them.  Each
word chooses two pairs that don't overlap, as rare as possible: its pivots.
One edit spoils one of them at most, so of two words a letter apart, the one
with the commoner pivots has a pivot of the other among its own pairs that are
no commoner than these - its prefix.  Pivots are therefore joined with the
prefixes of all words.

Where a pair may lie is limited, too.  If the edit comes before the second pivot,
that pivot and all that follows are the same in both words, with the same place
from the end; otherwise the first pivot and all before it are, with the same place
from the start.  The letter at the far end agrees as well, unless just that one was
edited; such words meet by all their other letters.  These places and letters are the
join keys, and pivots are chosen to be rare together with them.  Words that meet are
compared, first by the sets of their letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.session import work_dir

LETTERS = r"A-Za-zÀ-ÿ"
#: Shorter words have too many neighbours that are words of their own.
SHORTEST = 7
#: A word is read as its near word if that occurs at least so many times as often.
FACTOR = 10
#: Letter pairs whose counts every task gets; all others are rarer than these.
COUNTED_PAIRS = 1 << 16
#: Letters beside a pair that have to agree with it.
BESIDE = 12
#: How much rarer each such letter makes the pair; this steers the choice of pivots only.
RARER = 1 / 8


def lower_ascii(word: Column) -> Column:
    """The word with A-Z in lower case; other capitals stay."""
    plain = ~word.rlike(r"[^\x00-\x7F]")
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def occurrences(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, word) for every run of at least ``shortest`` letters in the whole texts; none for null."""
    found = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{int(shortest)},}})"))
    return docs.select("doc_id", F.explode(found).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def pivots(word: str, counts: dict[str, int]) -> tuple[int, int, list[int]]:
    """The places of the word's two pivots, and of all pairs that are no commoner than these.

    Goes through the word once, with the best first pivot so far that ends before the present pair.
    """
    held = [counts.get(word[i : i + 2], 0) for i in range(len(word) - 1)]
    single = best = (float("inf"), 0, 0)
    for i in range(2, len(held)):
        before, after = min(i - 2, BESIDE), min(len(held) - 1 - i, BESIDE)
        single = min(single, (held[i - 2] * RARER**before, i - 2, 0))
        best = min(best, (single[0] + held[i] * RARER**after, single[1], i))
    _, first, second = best
    rank = [(n, word[i : i + 2]) for i, n in enumerate(held)]
    limit = max(rank[first], rank[second])
    return first, second, [i for i, r in enumerate(rank) if r <= limit]


def letter_set(word: str) -> int:
    """Bits for the first and second occurrence of each letter; an edit changes two of them at most."""
    once = twice = 0
    for c in word:
        bit = 1 << ord(c) % 31
        twice |= once & bit
        once |= bit
    return once | twice << 31


def placed_pairs(words: DataFrame, counts: dict[str, int]) -> DataFrame:
    """(word, letters, key, pivot): the prefix of every word, each pair by its place from both ends.

    Keys of whole words, and of those without their first or last letter, stand for edits of these letters.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word in batch["word"].to_pylist():
                first, second, prefix = pivots(word, counts)
                letters = letter_set(word)
                for i in prefix:
                    rows.append((word, letters, f"{i}<{word[max(0, i - BESIDE) : i + 2]}{word[-1]}", i == first))
                    rows.append((word, letters, f"{len(word) - i}>{word[i : i + 2 + BESIDE]}{word[0]}", i == second))
                rows += [(word, letters, key, True) for key in (f"<{word}", f"<{word[:-1]}", f">{word}", f">{word[1:]}")]
            kinds = {"word": pa.string(), "letters": pa.int64(), "key": pa.string(), "pivot": pa.bool_()}
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

    return words.select("word").mapInArrow(emit, "word string, letters long, key string, pivot boolean")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for all pairs, both ways round, of ``words`` that differ by one edit.

    An edit inserts, deletes or replaces one code point.  ``words`` holds distinct words of
    at least four letters, and is read several times.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    held = words.select(F.explode(F.array_distinct(pairs)).alias("pair")).groupBy("pair").count()
    common = held.orderBy(F.desc("count"), "pair").limit(COUNTED_PAIRS).collect()
    path = f"{work_dir(words.sparkSession, 'spelling')}/pairs"
    placed_pairs(words, {r["pair"]: r["count"] for r in common}).write.parquet(path)
    placed = words.sparkSession.read.parquet(path)
    pivot = placed.where("pivot").select("key", F.col("word").alias("other"), F.col("letters").alias("other_letters"))
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2
    met = placed.join(pivot, "key").where(alike & (F.levenshtein("word", "other", 1) == 1))
    one_way = met.select("word", F.col("other").alias("near"))
    return one_way.union(one_way.select("near", "word")).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms (``word``, ``form``) of every word end.

    Each step doubles how far a word looks ahead, until nothing changes.
    """
    folder, step = work_dir(forms.sparkSession, "roots"), 0
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        reached.write.parquet(f"{folder}/{step}")
        reached = forms.sparkSession.read.parquet(f"{folder}/{step}")
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(ahead, "root").isEmpty():
            return reached
        reached = reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        step += 1


def spelling_variants(found: DataFrame, shortest: int = SHORTEST, least: int = 2, factor: int = FACTOR) -> DataFrame:
    """What each word of ``found`` (``word``, one row for every occurrence) is a variant of.

    Words have at least ``shortest`` code points and ``least`` occurrences.  A word's form is
    the commonest word that differs from it by one edit, the first in code-point order of equally
    common ones, if it occurs at least ``factor`` times as often.  Forms may have forms
    themselves; the last one is the root.

    Columns: ``word``, ``form`` (null if none), ``root`` (the word itself if it has no form),
    ``n``, ``n_near`` and ``form_n``.  Null words don't count; without words there are no rows.
    """
    if shortest < 4:
        raise ValueError("words of under four letters have no two separate pairs")
    if factor < 2:
        raise ValueError("a form has to be commoner than its variant")
    folder = work_dir(found.sparkSession, "words")
    counted = found.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted.where(F.col("n") >= least).write.parquet(f"{folder}/counts")
    words = found.sparkSession.read.parquet(f"{folder}/counts")

    others = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    first = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    best = near_words(words).join(others, "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first.alias("best"))
    common = -F.col("best.less") >= F.col("n") * factor
    words.join(best, "word", "left").select(
        "word",
        F.when(common, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = found.sparkSession.read.parquet(f"{folder}/forms")
    ends = roots(forms.where("form IS NOT NULL"))
    return forms.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
