"""Exact tiles found through sketches."""

import math
import random

from tabprep.operators import tiles


def test_tiles_of_uneven_variables(spark, monkeypatch):
    rng = random.Random(4)
    rows = [
        (f"{rng.gauss(0, 50):.2f}", str(rng.choice([1, 1, 1, 2, 999999999])), rng.choice(["x", "", None]), "7" if i == 5 else None, f"-{i}")
        for i in range(4000)
    ]
    df = spark.createDataFrame(rows, "VAR_1 string, VAR_2 string, `VAR_3` string, `VAR_4.x` string, VAR_5 string").repartition(3)
    wanted = (0, 1, 5, 50, 95, 100)
    expected = set()
    for i, name in enumerate(df.columns):
        numbers = sorted(float(r[i]) for r in rows if r[i] not in (None, "", "x"))
        for t in wanted if numbers else ():
            expected.add((name, t, numbers[max(math.ceil(t * len(numbers) / 100), 1) - 1]))
    assert {tuple(r) for r in tiles.exact_tiles(df, wanted).collect()} == expected
    # Ranges that are far too narrow miss most tiles; these are found all the same.
    assert {tuple(r) for r in tiles.exact_tiles(df, wanted, reach=1e-9).collect()} == expected
    assert tiles.exact_tiles(df.limit(0), wanted).count() == 0 == tiles.exact_tiles(df, wanted, []).count()
