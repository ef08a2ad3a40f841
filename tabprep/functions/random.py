"""Seeded draws that depend only on a seed and a row key.

``rand(seed)`` depends on how rows are partitioned; these draws hash the seed,
a salt and the row key instead, so a rerun on differently partitioned data
gives every row the same draw.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def hash_uniform(seed: int, salt: str, *keys: Column) -> Column:
    """A uniform draw in (0, 1) from the 53 high bits of xxhash64(seed, salt, keys)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *keys)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def hash_normal(seed: int, salt: str, *keys: Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two hash uniforms."""
    u1 = hash_uniform(seed, f"{salt}:1", *keys)
    u2 = hash_uniform(seed, f"{salt}:2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
