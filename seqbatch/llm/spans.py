"""Matches of a pattern in a text with their places, as column functions.

A fold that appends to an array copies the array at every step, which takes time
with the square of the matches.  ``running`` combines all prefixes by doubling
instead, so texts with very many matches stay cheap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from seqbatch.llm.common import let


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Every element combined with all before it; ``combine`` must be associative.

    Each step combines elements 1, 2, 4 ... places apart, so n elements take log2(n) passes.
    """
    def step(done: Column, power: Column) -> Column:
        apart = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(done, lambda value, i: F.when(i >= apart, combine(F.get(done, i - apart), value)).otherwise(value))
    return F.aggregate(F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1), values, step)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, found), places in code points, the end exclusive."""
    def placed(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        lengths = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, gap: F.length(gap) + F.length(m))
        return F.zip_with(running(lengths, lambda a, b: a + b), found, lambda end, m: F.struct(
            (end - F.length(m)).alias("start"), end.alias("end"), m.alias("found")))
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(none))
