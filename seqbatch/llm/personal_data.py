"""Personal data in texts: strict forms, and candidates that boosted trees select.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  Beside them, generators of high recall propose more: any address-like
or number-like run, and cards and IP addresses within longer runs.  Boosted trees
score every proposal by its format and its context.  They learn from the corpus
itself: strict matches are positive in forms and places where the strict patterns
miss them, such as beside another number; broken ones are negative, and so are
proposals outside strict matches.  A number within a run that has a right check
digit may be a missed card, so it is no example; how many have one by chance is
known from those with a wrong one.  A threshold is calibrated on documents held
back from training, and proposals above it are added to the strict spans.

All work on texts is column functions; the trees are fitted on a small table of
counts per combination of feature values, whose size the features bound, and
compiled into one expression.
"""

from __future__ import annotations

from functools import reduce

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqbatch.llm.common import let

#: Kind, a cheap test whether a text can hold it, and the strict pattern.  The patterns
#: begin only where a run begins and never give back what they took, so they stay linear.
STRICT = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]+\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){15}", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Generators of high recall: kind, cheap test, pattern.  Cards and IP addresses are neighbouring digit groups of a run.
PROPOSED = {
    "email": (r"(?i)@|[(\[]at[)\]]",
              r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]])\x20?[a-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[a-z0-9-]++)*+"),
    "phone": (r"[0-9][\x20().0-9-]{5}", r"(?<![0-9A-Za-z])[+(]?[0-9][\x20().0-9-]{5,}[0-9]"),
    "card": STRICT["card"],
    "ip": (STRICT["ip"][0], r"[0-9]++(?:\.[0-9]++){3,}+"),
}
KINDS = list(STRICT)
#: Of ten numbers with any last digit, one has the right check digit.
BY_CHANCE = 1 / 9

#: The largest value of each feature, which bounds the table of counts.
FEATURES = {"kind": 3, "sound": 1, "crowded": 2, "digits": 20, "dots": 4, "breaks": 5, "plus": 1, "brackets": 1, "at": 1,
            "beside_letters": 1, "named": 1}


def spans(text: Column, test: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches with start and end in code points."""
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,end:int,found:string>>")
    place = lambda both: F.aggregate(
        F.sequence(F.lit(0), F.size(both["m"]) - 1), F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda acc, i: let(acc["at"] + F.length(F.get(both["g"], i)), lambda start: let(
            start + F.length(F.get(both["m"], i)), lambda end: F.struct(
                end.alias("at"), F.concat(acc["spans"], F.array(F.struct(
                    start.alias("start"), end.alias("end"), F.get(both["m"], i).alias("found")))).alias("spans")))),
        lambda acc: acc["spans"])
    found = let(F.struct(matches.alias("m"), gaps.alias("g")), lambda b: F.when(F.size(b["m"]) > 0, place(b)).otherwise(empty))
    return F.when(text.rlike(test), found).otherwise(empty)


def digits_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check-digit test of payment cards."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), add) % 10 == 0


def is_strict(kind: str, found: Column) -> Column:
    size = F.length(digits_of(found))
    return {"email": F.lit(True), "ip": found.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$"),
            "card": size.between(16, 19) & passes_luhn(digits_of(found)), "phone": size.between(8, 15)}[kind]


def within_runs(runs: Column, kind: str) -> Column:
    """The spans of neighbouring digit groups that have the size of a card or an IP address."""
    def parts(run: Column, groups: Column) -> Column:
        def enough(first: Column, last: Column, between: Column) -> Column:
            return between == 3 if kind == "ip" else (last["end"] - first["start"] - between).between(16, 19)
        return F.flatten(F.transform(groups, lambda first, i: F.transform(
            F.filter(F.slice(groups, i + 1, 19), lambda last, between: enough(first, last, between)), lambda last: F.struct(
                (run["start"] + first["start"]).alias("start"), (run["start"] + last["end"]).alias("end"),
                F.substring(run["found"], first["start"] + 1, last["end"] - first["start"]).alias("found")))))
    return F.flatten(F.transform(runs, lambda run: let(spans(run["found"], "[0-9]", "[0-9]++"), lambda groups: parts(run, groups))))


def is_sound(kind: Column, found: Column) -> Column:
    """Whether a proposal has what its kind needs, however it is written."""
    address = found.rlike(r"(?i)(?:@|[(\[]at[)\]])\x20?[a-z0-9-]+(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[a-z0-9-]+)+$")
    return (F.when(kind == "email", address).when(kind == "ip", is_strict("ip", found))
            .when(kind == "card", is_strict("card", found)).otherwise(is_strict("phone", found)))


def features(kind: Column, before: Column, found: Column, after: Column) -> Column:
    """Format and context of a proposed span, each value at most as in ``FEATURES``."""
    count = lambda pattern: F.length(F.regexp_replace(found, pattern, ""))
    values = {"kind": F.array_position(F.lit(KINDS), kind) - 1, "sound": is_sound(kind, found),
              "crowded": before.rlike(r"[0-9][\x20.-]?$").cast("int") + after.rlike(r"^[\x20.-]?[0-9]").cast("int"),
              "digits": count("[^0-9]"), "dots": count(r"[^.]"), "breaks": count(r"[^\x20-]"),
              "plus": found.startswith("+"), "brackets": found.contains("("), "at": found.contains("@"),
              "beside_letters": before.rlike(r"[\p{L}=\"]$") | after.rlike(r"^[\p{L}=\"]"),
              "named": F.lower(before).rlike(r"phone|tel|call|mobile|fax|mail|contact|card|visa|\bip\b")}
    return F.struct(*(F.least(values[name].cast("int"), F.lit(most)).alias(name) for name, most in FEATURES.items()))


def around(text: Column, span: Column) -> tuple[Column, Column]:
    """The 24 characters before a span and the two after it."""
    return (F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24))),
            F.substring(text, span["end"] + 1, F.lit(2)))


def examples(text: Column, span: Column) -> Column:
    """A strict match in forms and places that the strict patterns miss, and broken: features and whether it is real."""
    before, after = around(text, span)
    found, kind = F.substring(text, span["start"] + 1, span["end"] - span["start"]), span["kind"]
    example = lambda real, found, before=before, after=after: F.struct(
        features(kind, before, found, after).alias("features"), F.lit(real).alias("real"))
    last = F.substring(found, -1, 1)
    other = F.concat(F.regexp_replace(found, ".$", ""), ((last.cast("int") + 1) % 10).cast("string"))
    beside = lambda real, found, mark: [example(real, found, after=F.lit(mark + "1")), example(real, found, F.concat(before, F.lit("1" + mark))),
                                        example(real, found, F.concat(before, F.lit("1" + mark)), F.lit(mark + "1"))]
    return (F.when(kind == "card", F.array(*beside(True, found, " "), *beside(False, other, " ")))
            .when(kind == "ip", F.array(*beside(True, found, "."), *beside(False, F.regexp_replace(found, "^[0-9]+", "256"), ".")))
            .when(kind == "phone", F.array(example(True, F.substring(found, 2, 99)), example(False, F.substring(found, 2, 8))))
            .otherwise(F.array(example(True, F.regexp_replace(found, "@", " @ ")),
                               example(True, F.regexp_replace(F.regexp_replace(found, "@", " [at] "), r"\.", " [dot] ")),
                               example(False, F.regexp_replace(found, r"@([^.]*).*", " @$1")))))


def found_spans(docs: DataFrame, text_column: str) -> DataFrame:
    """``_row``, ``_text``, ``_strict`` (kind, start, end) and ``_proposed`` with features and whether it overlaps a strict one."""
    text = F.col("_text")

    def strict(kind: str) -> Column:
        return F.transform(F.filter(spans(text, *STRICT[kind]), lambda s: is_strict(kind, s["found"])), lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    def proposed(kind: str) -> Column:
        runs = spans(text, *PROPOSED[kind])
        return F.transform(within_runs(runs, kind) if kind in ("card", "ip") else runs, lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["found"].alias("found"),
            F.exists("_strict", lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])).alias("strict")))

    def described(s: Column) -> Column:
        before, after = around(text, s)
        return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["strict"].alias("strict"),
                        features(s["kind"], before, s["found"], after).alias("features"))

    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    may_hold = text.rlike(r"[0-9@]|[(\[][Aa][Tt][)\]]")
    return (docs.select(F.struct("*").alias("_row"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("_text"))
            .withColumn("_strict", F.when(may_hold, F.concat(*map(strict, STRICT))).otherwise(none))
            .withColumn("_proposed", F.when(may_hold, F.transform(F.concat(*map(proposed, PROPOSED)), described))))


def fit_trees(rows: list[tuple[tuple, float, float]], rounds: int = 30, rate: float = 0.3) -> list[tuple]:
    """Boosted two-level trees for the log-odds of (feature values, positives, negatives) rows.

    A tree is (feature, threshold, low side, high side); a side is such a split or a value.
    """
    scores = [0.0] * len(rows)

    def leaf(of: list[int], grads: list[tuple]) -> tuple[float, float]:
        g, h = sum(grads[i][0] for i in of), sum(grads[i][1] for i in of) + 1.0
        return g * g / h, rate * g / h

    def split(of: list[int], grads: list[tuple], depth: int):
        best = (leaf(of, grads)[0] + 1e-6, None)
        for f in range(len(FEATURES)):
            for at in sorted({rows[i][0][f] for i in of})[:-1]:
                low = [i for i in of if rows[i][0][f] <= at]
                high = [i for i in of if rows[i][0][f] > at]
                best = max(best, (leaf(low, grads)[0] + leaf(high, grads)[0], (f, at, low, high)), key=lambda b: b[0])
        if best[1] is None:
            return leaf(of, grads)[1]
        f, at, low, high = best[1]
        return (f, at, *(split(side, grads, depth - 1) if depth else leaf(side, grads)[1] for side in (low, high)))

    trees = []
    for _ in range(rounds if rows else 0):
        chances = [1 / (1 + math.exp(-s)) for s in scores]
        grads = [(pos - (pos + neg) * p, (pos + neg) * p * (1 - p)) for (_, pos, neg), p in zip(rows, chances)]
        trees.append(split(list(range(len(rows))), grads, 1))
        scores = [s + value_of(trees[-1], row[0]) for s, row in zip(scores, rows)]
    return trees


def value_of(tree, values: tuple) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if values[tree[0]] <= tree[1] else tree[3]
    return tree


def compiled(tree, values: Column) -> Column:
    """A tree as a column expression over the feature struct."""
    if not isinstance(tree, tuple):
        return F.lit(float(tree))
    name = list(FEATURES)[tree[0]]
    return F.when(values[name] <= tree[1], compiled(tree[2], values)).otherwise(compiled(tree[3], values))


def train(found: DataFrame, precision: float) -> tuple[list[tuple], float]:
    """Trees from the feature counts of all documents, and the lowest threshold that
    keeps ``precision`` on the documents held back (a fifth, by a hash of the text)."""
    card = KINDS.index("card")
    is_card = lambda p: (p["features"]["kind"] == card) & (p["features"]["sound"] == 1)
    others = F.transform(F.filter("_proposed", lambda p: ~p["strict"] & ~is_card(p)), lambda p: F.struct(
        p["features"].alias("features"), F.lit(0).alias("real"), F.lit(1).alias("met")))
    made = F.flatten(F.transform("_strict", lambda s: F.transform(examples(F.col("_text"), s), lambda e: F.struct(
        e["features"].alias("features"), e["real"].cast("int").alias("real"), F.lit(0).alias("met")))))
    counts = (found.filter("_proposed is not null")
              .select((F.pmod(F.xxhash64("_text"), F.lit(5)) == 0).alias("held"), F.explode(F.concat(others, made)).alias("p"))
              .groupBy("held", "p.features").agg(F.sum("p.real").alias("yes"), F.count("*").alias("all"), F.sum("p.met").alias("met"))).collect()
    rows = [(r.held, tuple(r.features), r.yes, r["all"] - r.yes) for r in counts]
    rows += [(r.held, tuple((r.features.asDict() | {"sound": 1}).values()), 0, r.met * BY_CHANCE)
             for r in counts if r.features.kind == card and not r.features.sound and r.met]
    trees = fit_trees([r[1:] for r in rows if not r[0]])
    ranked = sorted(((sum(value_of(t, values) for t in trees), yes, no) for held, values, yes, no in rows if held), reverse=True)
    threshold, right, wrong = math.inf, 0, 0
    for score, yes, no in ranked:
        right, wrong = right + yes, wrong + no
        if right >= precision * (right + wrong):
            threshold = score
    return trees, max(threshold, 0.0)


def without_covered(found: Column) -> Column:
    """Ordered spans of one kind without those that lie within the others, such as the middle of two cards side by side."""
    def add(acc: Column, s: Column) -> Column:
        covered = (s["end"] <= acc["at"]) | ((s["start"] < acc["at"]) & F.exists(found, lambda t: t["start"].between(
            acc["at"], acc["at"] + 1) & (t["end"] >= s["end"])))
        return F.when(covered, acc).otherwise(F.struct(s["end"].alias("at"), F.concat(acc["kept"], F.array(s)).alias("kept")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("kept")), add, lambda acc: acc["kept"])


def find_personal_data(docs: DataFrame, text_column: str = "text", precision: float = 0.98) -> DataFrame:
    """``docs`` with ``strict_spans`` and ``spans``: arrays of (kind, start, end) in code points.

    ``spans`` are the strict ones and the proposals that the trees select and
    that overlap none of them, ordered by kind as in ``STRICT``, then start.  A
    null or empty text has no spans; without proposals nothing is added.
    Repeated rows stay; columns named like a result are replaced.
    """
    found = found_spans(docs, text_column)
    trees, threshold = train(found, precision)
    score = lambda p: reduce(Column.__add__, [compiled(t, p["features"]) for t in trees], F.lit(0.0))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    chosen = none if threshold == math.inf else F.coalesce(F.transform(
        F.filter("_proposed", lambda p: ~p["strict"] & (score(p) >= threshold)),
        lambda p: F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end"))), none)
    of_kind = lambda of, kind: F.array_sort(F.filter(of, lambda s: s["kind"] == kind))
    ordered = let(chosen, lambda more: F.concat(*(F.array_sort(F.concat(
        of_kind(F.col("_strict"), kind), let(of_kind(more, kind), without_covered))) for kind in KINDS)))
    kept = [F.col("_row")[c].alias(c) for c in docs.columns if c not in ("strict_spans", "spans")]
    return found.select(*kept, F.col("_strict").alias("strict_spans"), ordered.alias("spans"))


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in ``<email>``.

    Where spans overlap, the rest of the later one is replaced by its own kind.
    """
    found = find_personal_data(docs.select(F.struct("*").alias("document"), F.col(text_column).alias("text")))
    text = F.col("text")
    in_order = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    cut = lambda acc, s: F.when(s["end"] <= acc["at"], acc).otherwise(F.struct(s["end"].alias("at"), F.concat(
        acc["text"], F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0))), F.lit("<"), s["kind"], F.lit(">")).alias("text")))
    redacted = F.aggregate(in_order, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                           lambda acc: F.concat(acc["text"], F.substring(text, acc["at"] + 1, F.length(text))))
    changed = F.when(F.size("spans") > 0, redacted).otherwise(text)
    return found.select(*((changed if c == text_column else F.col("document")[c]).alias(c) for c in docs.columns))
