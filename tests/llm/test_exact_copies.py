import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tabprep.llm.exact_copies import digest_128, exact_copies, without_copies
from tests.llm.rows import documents, texts_with_copies


def expected(rows):
    """Compare every text with all others."""
    texts = [re.sub(r"[ \t-\r]+", " ", text or "") for _, text in rows]
    found = []
    for (doc_id, _), text in zip(rows, texts):
        equal = [other for (other, _), t in zip(rows, texts) if t == text]
        keep = min((i for i in equal if i is not None), default=None)
        found.append((doc_id, keep, len(equal), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(found, key=repr)


# A digest of one bit stands for several texts each time, as 128 bits hardly ever do.
@pytest.mark.parametrize("digest", [digest_128, lambda text: F.length(text) % 2])
def test_groups_equal_texts_whatever_the_digest(spark, digest):
    rows = texts_with_copies() + [
        (60, "a  b"), (61, "a\tb"), (62, "a \n\x0b b"), (63, " a b"), (64, "a b"), (65, "a b"), (66, "A b"),
        (67, " "), (68, "\n\n"), (69, "x" * 100_000), (70, "x" * 100_000), (None, "a b"), (None, "only here"),
        (71, "twice"), (71, "twice"), (72, "other text"), (72, "one id"),
    ]
    got = exact_copies(documents(spark, rows), digest).collect()
    assert sorted((tuple(r) for r in got), key=repr) == expected(rows)


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, digest string, keep_id int, `a.b` int"
    assert exact_copies(documents(spark, [], schema)).count() == 0
    rows = [(2, "t", "x", 1, None), (1, "t", None, 2, 5), (3, None, "x", 3, 6)]
    assert {(r["doc_id"], r["keep_id"]) for r in exact_copies(documents(spark, rows, schema)).collect()} == {(1, 1), (2, 1), (3, 3)}
    left = without_copies(documents(spark, rows, schema))
    assert left.columns == ["doc_id", "text", "digest", "keep_id", "a.b"]
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 3]
