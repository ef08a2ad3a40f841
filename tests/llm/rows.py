"""Made-up texts for tests of the text operators."""

import random


def words(rng: random.Random, n: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n)]


def documents(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def texts_with_copies(seed: int = 5) -> list[tuple[int, str | None]]:
    """Random texts that share passages, with copies, empty and null texts; all made up for tests."""
    rng = random.Random(seed)
    passages = [" ".join(words(rng, 70)) for _ in range(4)]
    rows: list[tuple[int, str | None]] = []
    for doc_id in range(40):
        parts = [" ".join(words(rng, rng.randint(0, 60))) for _ in range(3)]
        if doc_id % 3 == 0:
            parts.insert(1, rng.choice(passages))
        if doc_id % 7 == 0:
            parts.append(rng.choice(passages)[rng.randint(0, 40) :])
        rows.append((doc_id, "\n".join(parts)))
    rows += [(50, rows[3][1]), (51, rows[3][1]), (52, None), (53, ""), (54, "é" * 400), (55, "ab " * 300), (56, "ü")]
    return rows
