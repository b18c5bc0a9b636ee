"""Documents rearranged so that a model learns to fill in the middle.

A text is cut at two seeded places between its units (a word with the white space
before it, or white space at the end) and written with sentinels as
prefix-suffix-middle or suffix-prefix-middle.  One full match of a repeated group
keeps every repetition, so its ends give the number of units and both cuts
without a loop.  Everything else is column arithmetic, and the text itself never
comes back from Python.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from seqbatch.functions.shipping import ship_by_value
from seqbatch.llm.common import let

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Possessive, so that the match of a long text keeps nothing to go back to.
UNITS = r"(?:([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++))*+"


@F.pandas_udf(StructType([StructField(name, LongType()) for name in ("units", "first", "last")]))
def cuts(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Units of a text, and the places in code points after ``one`` and ``other`` modulo units + 1 of them, in order."""
    units = regex.compile(UNITS)

    def cut(text: str, one: int, other: int) -> tuple[int, int, int]:
        ends = units.fullmatch(text).ends(1)
        n = len(ends)
        first, last = sorted((one % (n + 1), other % (n + 1)))
        return n, ends[first - 1] if first else 0, ends[last - 1] if last else 0
    return pd.DataFrame(map(cut, text, one, other), columns=["units", "first", "last"])


def draws(key: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers from the seed and a document's key; a null key draws like an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, start, 8), 16, 10).cast("long") for start in (1, 9, 17, 25)]


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80,
                   text_column: str = "text", key_column: str = "doc_id") -> DataFrame:
    """``docs`` with ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged, of these ``suffix_first_percent`` as
    ``spm`` (suffix, prefix, middle) and the others as ``psm``.  The rest is
    ``plain``: the text as it is, without character counts.  Empty texts and
    texts that hold a sentinel are always plain; a null text is an empty one.
    Rows with the same key are cut with the same draws.  Columns named like a
    result are replaced.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    one, other, rearranged, order = draws(F.col(key_column), seed)
    plain = (text == "") | text.rlike("<[PSM]>") | (rearranged % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")

    def arranged(cut: Column) -> Column:
        first, last = cut["first"].cast("int"), cut["last"].cast("int")
        prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), first))
        suffix = F.concat(F.lit(SUFFIX), F.substring(text, last + 1, F.length(text)))
        middle = F.concat(F.lit(MIDDLE), F.substring(text, first + 1, last - first))
        return F.when(F.col("_form") == "plain", text).when(F.col("_form") == "psm", F.concat(prefix, suffix, middle)).otherwise(
            F.concat(suffix, prefix, middle))

    results = ("units", "form", "prefix_chars", "middle_chars", "output")
    cut, moved = F.col("_cut"), F.col("_form") != "plain"
    return (docs.withColumns({"_cut": cuts(text, one, other), "_form": form})
            .select(*(F.col(f"`{c}`") for c in docs.columns if c not in results), cut["units"].alias("units"), F.col("_form").alias("form"),
                    F.when(moved, cut["first"]).alias("prefix_chars"), F.when(moved, cut["last"] - cut["first"]).alias("middle_chars"),
                    arranged(cut).alias("output")))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    join = lambda parts: F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(let(F.split(output, "<[PSM]>", -1), join))


ship_by_value(__name__)
