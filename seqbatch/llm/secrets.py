"""Secrets in texts: strict forms, and credentials whose parts stand together.

Strict patterns find assigned secrets, access keys and long hexadecimal strings.
Many secrets have no such form: a password after ``pwd:`` or a bare mixed string
is a weak candidate, since clean texts hold such strings too.  A weak candidate is
reported only if a complementary part of a credential, an account identifier or a
service address, lies near it in the same scope.  Scopes are the blocks of a text
between empty lines, such as the sections of a settings file.

The parts of a text are joined by their places: one pass over the ordered parts
carries the last identifier, address and scope end along, another does so from
the end.  No pairs are formed, and a document is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqbatch.llm.common import let
from seqbatch.llm.spans import matches, running

#: Separator between a name and its value.
IS = r"[\"']?\x20*[:=]\x20*[\"']?"
#: Kind, pattern, and the group whose length counts with its least length.
STRICT = {
    "assign": (rf"(?i:password|passwd|secret|token|api_?key){IS}([A-Za-z0-9+/_.=-]+)", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}+", 0, 32),
}
#: The kind of reported weak candidates.
LINKED = "credential"
KINDS = [*STRICT, LINKED]

#: Parts of credentials.  Values and bare strings are taken whole, so the patterns stay linear.
NAMED = rf"(?<![A-Za-z0-9])(?i:pwd|pass(?:phrase|code)?|credentials?|auth|(?:access|account|private|shared|signing)[_-]?key){IS}[^\x00-\x20\"',;]{{6,}}+"
BARE = r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/_-]{20,128}+={0,2}(?![A-Za-z0-9+/=_-])"
IDENTIFIER = (rf"(?:AKIA|ASIA)[A-Z0-9]{{12,}}+"
              rf"|(?<![A-Za-z0-9])(?i:user(?:[_-]?name)?|login|account|(?:client|app|access[_-]?key|key|account)[_-]?id){IS}[A-Za-z0-9_.@+-]{{3,}}+")
ENDPOINT = (r"(?i:https?|ftps?|wss?|amqps?|redis|mysql|postgres(?:ql)?|mongodb(?:\+srv)?)://[^\x00-\x20\"'<>]++"
            rf"|(?<![A-Za-z0-9])(?i:host(?:[_-]?name)?|endpoint|server){IS}[A-Za-z0-9_.:-]{{4,}}+")
SCOPE_END = r"\n[\x20\x09\x0D]*+\n"
PARTS = {"identifier": IDENTIFIER, "address": ENDPOINT, "named": NAMED, "scope_end": SCOPE_END, "bare": BARE}

#: Stands before every place of a text.
NOWHERE = -(1 << 30)


def strict_spans(text: Column, kind: str) -> Column:
    """Matches of one strict form as (start, kind number, end); those that are too short are dropped."""
    pattern, group, least = STRICT[kind]
    enough = lambda found: F.length(F.regexp_extract(found, pattern, group) if group else found) >= least
    return F.transform(F.filter(matches(text, pattern), lambda m: enough(m["found"])), lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))


def part_of(found: Column) -> Column:
    """Which part of a credential a match is; a bare string must mix cases and digits."""
    mixed = found.rlike("[A-Z]") & found.rlike("[a-z]") & found.rlike("[0-9]")
    name = F.when(F.lit(False), "")
    for part, pattern in PARTS.items():
        if part != "bare":
            name = name.when(found.rlike(f"^(?:{pattern})"), part)
    return name.when(mixed, "bare").otherwise("none")


def linked_secrets(text: Column, strict: Column, reach: int) -> Column:
    """Weak candidates near a complementary part in their scope and apart from strict spans."""
    parts = F.transform(matches(text, "|".join(PARTS.values())), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), part_of(m["found"]).alias("part")))
    known = F.transform(strict, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit("strict").alias("part")))

    def latest(parts: Column, start, end) -> Column:
        """Per part the last place of each complementary part, scope end and strict span up to it."""
        of = lambda p, part, place: F.when(p["part"] == part, place).otherwise(NOWHERE).alias(part)
        places = F.transform(parts, lambda p: F.struct(
            *(of(p, part, start(p)) for part in ("identifier", "address", "scope_end")), of(p, "strict", end(p))))
        return running(places, lambda a, b: F.struct(*(F.greatest(a[c], b[c]).alias(c) for c in ("identifier", "address", "scope_end", "strict"))))

    def judged(parts: Column) -> Column:
        before = latest(parts, lambda p: p["start"], lambda p: p["end"])
        after = F.reverse(latest(F.reverse(parts), lambda p: -p["start"], lambda p: -p["start"]))
        return F.zip_with(parts, F.arrays_zip(before.alias("before"), after.alias("after")), lambda p, near: F.struct(
            p.alias("p"), near["before"].alias("before"), near["after"].alias("after")))

    def is_linked(j: Column) -> Column:
        p, before, after = j["p"], j["before"], j["after"]
        beside = lambda part: (((before[part] > before["scope_end"]) & (p["start"] - before[part] <= reach))
                               | ((after[part] > after["scope_end"]) & (-p["start"] - after[part] <= reach)))
        apart = (before["strict"] <= p["start"]) & (-after["strict"] >= p["end"])
        return apart & F.when(p["part"] == "named", beside("identifier") | beside("address")).when(
            p["part"] == "bare", beside("identifier")).otherwise(False)

    return let(F.array_sort(F.concat(parts, known)), lambda parts: F.transform(F.filter(judged(parts), is_linked), lambda j: F.struct(
        j["p"]["start"].alias("start"), F.lit(KINDS.index(LINKED)).alias("kind"), j["p"]["end"].alias("end"))))


def find_secrets(docs: DataFrame, text_column: str = "text", reach: int = 400) -> DataFrame:
    """``docs`` with ``strict_spans`` and ``spans``: arrays of (kind, start, end) in code points.

    ``spans`` are the strict ones and, as kind ``credential``, weak candidates
    with a complementary part at most ``reach`` characters away in their scope.
    Both are ordered by start, then kind as in ``KINDS``.  A null or empty text has
    no spans.  Repeated rows and null ids stay; columns named like a result are
    replaced.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    strict = F.array_sort(F.concat(*(strict_spans(text, kind) for kind in STRICT)))
    linked = lambda strict: F.when(text.rlike(f"{NAMED}|{BARE}"), linked_secrets(text, strict, reach)).otherwise(none)
    found = let(strict, lambda strict: F.struct(strict.alias("strict"), F.array_sort(F.concat(strict, linked(strict))).alias("all")))
    named = lambda spans: F.transform(spans, lambda s: F.struct(
        F.element_at(F.lit(KINDS), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    others = [c for c in docs.columns if c not in ("strict_spans", "spans")]
    return docs.select(*(docs[f"`{c}`"] for c in others), found.alias("_found")).select(
        *(F.col(f"`{c}`") for c in others), named(F.col("_found.strict")).alias("strict_spans"), named(F.col("_found.all")).alias("spans"))
