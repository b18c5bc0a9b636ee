"""The corpus operators against plain Python on small rows built here.

All texts, addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_clean, keep_one_of_each_group, mix, pack, redact_personal_data
from seqbatch.llm.class_model import language_model_scores
from seqbatch.llm.common import tokenizer_path
from seqbatch.llm.mixing import fill_budget, mix_sources
from seqbatch.llm.near_duplicates import near_duplicates
from seqbatch.llm.nearest_vectors import cover_tree, nearest_vectors, search
from seqbatch.llm.packing import Limits, pack_documents
from seqbatch.llm.personal_data import find_personal_data, redact
from seqbatch.llm.quality import judge
from seqbatch.llm.repeated_passages import BLOCK, distinct_windows, hashed_words, remove_repeated_passages, rolled
from seqbatch.llm.repeated_strings import remove_repeated_strings
from seqbatch.llm.token_counts import PrefixCounter, prefix_token_counts, total, within_budget

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["amber", "Birch", "cold", "é", "delta", "ember.", "fox", "I'll", "grün", "42", "#tag", "日本"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(0, 120))) for _ in range(40)]
    near = texts[3].split() + ["more"]
    return [*texts, texts[3], " ".join(near), texts[5] + "\n" + texts[5], None, "", " \n ", "a" * 300, "one", "long " * 4000,
            "x <|endoftext|> y", "two  spaces\t tab ", texts[7].upper()]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with an extra column whose name an operator uses for a result."""
    rows = [(i, t, ["b", "a", None][i % 3], i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long")


def test_token_counts_equal_the_library(docs, texts):
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    counted = prefix_token_counts(docs, tokenizer_path("word_bpe_49k.json"))
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in counted.collect()} == {
        i: (len((t or "").encode()), count(t or "")) for i, t in texts.items()}
    for row in within_budget(counted, 7).collect():
        text = texts[row.doc_id] or ""
        assert count(text[:row.prefix_length]) <= 7
        assert all(count(text[:n]) > 7 for n in range(row.prefix_length + 1, min(len(text), row.prefix_length + 20)))


def test_every_prefix_count_equals_the_library():
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    counter = PrefixCounter(tokenizer_path("word_bpe_49k.json"))
    for text in ("Shouldn't we've 12.5% naïve-ish straße", "transformation!!! 'res", "日本語 ok"):
        steps = counter.text(text)
        assert [total(steps[:n]) for n in range(1, len(text) + 1)] == [
            len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(1, len(text) + 1)]


@pytest.mark.parametrize("limits", [Limits(), Limits(tokens=64, segments=3, loss_tokens=50)])
def test_packing_keeps_every_token_within_the_limits(docs, texts, limits):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    pieces = pack_documents(docs, tokenizer_path("byte_bpe_50k.tiktoken"), limits).collect()
    of_doc, of_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        of_doc[p.doc_id].append(p)
        of_sequence[p.sequence_id].append(p)
        assert p.ids_crc32 == zlib.crc32(p.ids)
    for i, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(bytes(p.ids) for p in sorted(of_doc[i], key=lambda p: p.start)) == ids
    for own in of_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:n]) for n in range(len(own))]
        assert sum(p.length for p in own) <= limits.tokens and sum(p.loss_tokens for p in own) <= limits.loss_tokens
        assert len(own) <= limits.segments


def test_short_texts_leave_little_padding(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(["a"] * draw.randint(0, 19))) for i in range(20_000)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_path("byte_bpe_50k.tiktoken"), with_ids=False)
    sizes = [r.size for r in pieces.groupBy("sequence_id").agg(F.sum("length").alias("size")).collect()]
    padded = [size if size & (size - 1) == 0 else 2048 for size in sizes]
    assert sum(sizes) > 0.98 * sum(padded)


def groups_from_all_pairs(texts):
    """Per document: size of its shingle set, smallest document reachable over links, and whether that is itself."""
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").encode().lower().decode())
        sets[i] = {tuple(words[n:n + 5]) for n in range(max(len(words) - 4, 1))} if words else set()
    links = [(i, j) for i, a in sets.items() for j, b in sets.items() if a and b and 100 * len(a & b) >= 75 * len(a | b)]
    group, before = {i: i for i in sets}, None
    while group != before:
        before = dict(group)
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_equal_all_pairs(docs, texts):
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()} == groups_from_all_pairs(texts)


@pytest.mark.parametrize("members", [50_000, 7])
def test_drifting_copies_are_linked_where_similar(spark, monkeypatch, members):
    """Copies of one text, many just too different to be linked, compared in several blocks."""
    monkeypatch.setattr("seqbatch.llm.near_duplicates.MEMBERS", members)
    monkeypatch.setattr("seqbatch.llm.near_duplicates.BLOCK", 5_000)
    draw = random.Random(8)
    base = [f"w{draw.randrange(500)}" for _ in range(150)]
    texts = {}
    for i in range(160):
        words = list(base)
        for _ in range(draw.choice([1, 3, 4, 5])):
            words[draw.randrange(len(words))] = f"edit{draw.randrange(10_000)}"
        texts[i] = " ".join(words)
    expected = groups_from_all_pairs(texts)
    assert 20 < sum(kept for _, _, kept in expected.values()) < 140
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame).collect()} == expected


def test_quality_measures(docs, texts):
    for r in judge(docs).collect():
        text, m = texts[r.doc_id] or "", r.measures
        words = WORD.findall(text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {n + k for n, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert r.kept == (not r.failed) and r.size == r.doc_id


def test_quality_rules_agree_with_labels(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet").select("doc_id", "quality")
    judged = judge(spark.read.parquet(f"{small}/documents.parquet")).join(labels, "doc_id").collect()
    assert sum(r.kept == bool(r.quality) or "words" in r.failed for r in judged) >= 0.97 * len(judged)


def test_personal_data_is_found_and_redacted(spark):
    rows = [(1, "é write to a.b@mail.example or +1 (555) 010-9999 now"), (2, "card 4111 1111 1111 1111, not 4111 1111 1111 1112"),
            (3, "at 10.0.0.255 but not 10.0.0.256"), (4, None), (5, ""), (6, "9" * 5000)]
    found = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r.doc_id: [tuple(s) for s in r.strict_spans] for r in find_personal_data(found).collect()}
    assert spans == {1: [("email", 11, 27), ("phone", 31, 48)], 2: [("card", 5, 24)], 3: [("ip", 3, 13)], 4: [], 5: [], 6: []}
    texts = {r.doc_id: r.text for r in redact(found).collect()}
    assert texts[1].startswith("é write to <email> or <phone> now") and texts[4] is None and texts[6] == "9" * 5000


def test_columns_named_like_results_stay(spark):
    """The address is made up."""
    text = " ".join(f"word{n} and the" for n in range(60)) + " a.b@mail.example"
    docs = spark.createDataFrame([(1, text, "k", "f", "m", "s", "t")], "doc_id long, text string, kept string, failed string, "
                                 "measures string, spans string, strict_spans string")
    for stage in (keep_clean, redact_personal_data):
        found = stage(spark, docs, "").collect()
        assert [tuple(r)[2:] for r in found] == [("k", "f", "m", "s", "t")] and found[0].text.startswith("word0")


def test_overlapping_personal_data_is_redacted_whole(spark):
    """The address and the numbers are made up."""
    rows = [(1, "a 10.0.0.18 4111 1111 1111 1111 b"), (2, "a +4912345678.jo@x.example b")]
    found = redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: "a <ip><card> b", 2: "a <phone><email> b"}


def test_personal_data_within_longer_numbers_is_found(spark):
    """Single cards and addresses are enough to learn from; all numbers are made up."""
    draw = random.Random(3)

    def card(right: bool = True) -> str:
        digits = [draw.randrange(10) for _ in range(15)]
        total = sum(sum(divmod(2 * d, 10)) if n % 2 == 0 else d for n, d in enumerate(digits))
        return "".join(map(str, digits)) + str((-total + (not right)) % 10)

    texts = [f"of {card()} from {n}.20.30.{n} and {card(False)} to" for n in range(100)]
    pair, wrong = f"é {card()} {card()} so", f"é {card(False)} {card(False)} so"
    rows = [*enumerate(texts), (200, pair), (201, wrong), (202, "by 300.10.0.0.18 so"), (203, "by 300.10.0.0.256 so")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: ([tuple(s) for s in r.spans], r.strict_spans) for r in find_personal_data(frame).collect()}
    assert found[200] == ([("card", 2, 18), ("card", 19, 35)], []) and found[201] == ([], [])
    assert found[202] == ([("ip", 7, 16)], []) and found[203] == ([], [])
    assert all(spans == strict for i, (spans, strict) in found.items() if i < 200)
    assert {r.doc_id: r.text for r in redact(frame).collect()}[200] == "é <card> <card> so"


def test_budget_is_filled_exactly_where_it_can_be():
    taken = fill_budget([3, 5, 70], [10, 4, 2], 101)
    assert sum(s * n for s, n in zip([3, 5, 70], taken)) == 101 and all(n <= m for n, m in zip(taken, [10, 4, 2]))
    assert fill_budget([4], [3], 7) == [1] and fill_budget([0, 2], [5, 1], 0) == [0, 0]


def test_mixing_meets_the_targets(docs, texts):
    rows = mix_sources(docs, [5, 2, 1]).collect()
    again = {r.doc_id: r.copies for r in mix_sources(docs, [5, 2, 1]).collect()}
    taken, target, longest = collections.Counter(), {}, collections.Counter()
    for r in rows:
        source = ["b", "a", None][r.doc_id % 3]
        taken[source] += r.taken
        target[source] = r.target
        longest[source] = max(longest[source], r.size)
        assert r.size == len(WORD.findall(texts[r.doc_id] or "")) and r.taken <= 3 * r.size and again[r.doc_id] == r.copies
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    # the source with one document of 4000 words may miss by as much, for it takes documents whole
    assert all(abs(taken[s] - target[s]) <= (5 if longest[s] < 1000 else longest[s]) for s in target)


def test_repeated_passages_go(docs, texts):
    first = {}
    split = {i: (t or "").encode().split() for i, t in texts.items()}
    for i, words in split.items():
        for n in range(len(words) - 12):
            first.setdefault(tuple(words[n:n + 13]), i)
    found = {r.doc_id: (r.n_removed, r.kept_sha256) for r in remove_repeated_passages(docs).collect()}
    for i, words in split.items():
        gone = {n + k for n in range(len(words) - 12) if first[tuple(words[n:n + 13])] < i for k in range(13)}
        kept = b" ".join(w for n, w in enumerate(words) if n not in gone)
        assert found[i] == (len(gone), hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("places", [20_000, 1])
def test_repeated_strings_go(spark, texts, monkeypatch, places):
    """Also where pieces that occur often are spread over several buckets."""
    monkeypatch.setattr("seqbatch.llm.repeated_strings.PLACES", places)
    line = "a line that stands in many of the documents, with a hundred and more bytes, so that it is found in each of them. "
    texts = texts | {n: f"{n} {line}{n % 3} {line[:90]}" for n in range(100, 140)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    seen = set()
    found = {r.doc_id: (r.n_removed, r.kept_sha256) for r in remove_repeated_strings(docs).collect()}
    for i, text in texts.items():
        data, gone = (text or "").encode(), set()
        for n in range(len(data) - 99):
            if data[n:n + 100] in seen:
                gone.update(range(n, n + 100))
            seen.add(data[n:n + 100])
        kept = bytes(b for n, b in enumerate(data) if n not in gone)
        assert found[i] == (len(gone), hashlib.sha256(kept).hexdigest())


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = {i: v.tolist() for i, v in enumerate(np.round(draw.normal(size=(300, 6)), 1))} | {300: [0.5] * 6, 301: [0.5] * 6}
    rows = [*vectors.items(), (400, None), (401, [math.nan] * 6), (402, [None] * 6), (403, [])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 10 = 0", k=7, block=64)
    scaled = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    expected = set()
    for q in (i for i in scaled if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(scaled[q], v)), i) for i, v in scaled.items() if i != q)[:7]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_points_that_small_balls_cannot_cover_stay_together():
    draw = np.random.default_rng(3)
    assert not cover_tree(draw.normal(size=(3000, 64))).children
    apart = np.repeat(np.eye(8) * 1000, 400, axis=0) + draw.normal(size=(3200, 8))
    assert sorted(len(child.rows) for child in cover_tree(apart).children) == [400] * 8


@pytest.mark.parametrize("kind", ["spread", "clusters", "copies", "few values"])
def test_search_of_large_blocks_equals_brute_force(kind):
    draw = np.random.default_rng(4)
    points = {"spread": lambda: draw.integers(-30, 30, (6000, 64)), "few values": lambda: draw.integers(-2, 2, (6000, 3)),
              "clusters": lambda: draw.integers(-500, 500, (12, 8))[draw.integers(0, 12, 6000)] + draw.integers(-9, 9, (6000, 8)),
              "copies": lambda: draw.integers(-30, 30, (40, 16))[draw.integers(0, 40, 6000) // 2]}[kind]().astype("float32")
    ids = draw.permutation(6000)
    asked = ids % 20 == 0
    found = search(points[asked], ids[asked], points, ids, 7)
    for query, own, scores, best in zip(points[asked], ids[asked], found.scores, found.ids):
        every = points.astype("float64") @ query
        order = [n for n in np.lexsort((ids, -every)) if ids[n] != own][:7]
        assert (scores.tolist(), best.tolist()) == (every[order].tolist(), ids[order].tolist())


def test_language_model_beats_the_unigram_base(spark, small):
    held = "crc32(cast(doc_id as string)) % 7 = 2"
    scores = language_model_scores(spark.read.parquet(f"{small}/documents.parquet"), f"not {held}").filter(held).collect()
    assert sum(r.score for r in scores) > sum(r.base_score for r in scores)


def test_words_beyond_the_most_frequent_have_classes(spark):
    """Two kinds of words take turns; the texts scored hold only the less frequent ones."""
    draw = random.Random(4)
    often, seldom = ([[f"{kind}{part}{n}" for n in range(size)] for kind in "ab"] for part, size in (("x", 2048), ("y", 300)))
    turns = [(own + less) * 6 for own, less in zip(often, seldom)]
    turns = [own + extra * 6 for own, extra in zip(turns, often)]
    for own in turns:
        draw.shuffle(own)
    text = [w for pair in zip(*turns) for w in pair]
    rows = [(n, " ".join(text[n * 100:n * 100 + 100])) for n in range(len(text) // 100)]
    first, second = seldom[0][:50], seldom[1][:50]
    rows += [(-1, " ".join(w for pair in zip(first, second) for w in pair)), (-2, " ".join(first + second))]
    found = language_model_scores(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id >= 0").filter("doc_id < 0")
    scores = {r.doc_id: r.score for r in found.collect()}
    assert scores[-1] > scores[-2] + 5


def test_base_scores(docs, texts):
    counts, tokens = collections.Counter(), {i: [*(t or "").encode().lower().split(), None] for i, t in texts.items()}
    for i, own in tokens.items():
        counts.update(own if i % 3 else [])
    total_tokens, distinct = sum(counts.values()), len(counts)
    for r in language_model_scores(docs, "doc_id % 3 > 0").collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total_tokens)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total_tokens + distinct + 1)) for w in own))
        assert math.isfinite(r.score)


@pytest.mark.parametrize("operator", [
    near_duplicates, judge, find_personal_data, remove_repeated_passages, remove_repeated_strings,
    lambda d: mix_sources(d, [5, 2, 1]), lambda d: language_model_scores(d, "true"),
    lambda d: pack_documents(d, tokenizer_path("byte_bpe_50k.tiktoken")),
    lambda d: prefix_token_counts(d, tokenizer_path("word_bpe_49k.json"))])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_stages_with_repeated_and_missing_ids(spark):
    """Made-up documents: copies, a repeated row, one id for two texts, and no id."""
    text = lambda word: " ".join(f"{word}{n}" for n in range(60))
    rows = [(1, "a", text("x")), (2, "a", text("x")), (3, "b", text("y")), (3, "b", text("y")), (4, "b", text("z")), (4, "b", text("v")),
            (None, "c", text("w")), (None, None, text("u")), (5, "c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("copies", F.lit("own"))
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert collections.Counter(r.doc_id for r in kept.collect()) == {1: 1, 3: 1, 4: 1, 5: 1, None: 2}

    mixed = mix(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = collections.Counter(tuple(r) for r in mixed.collect())
    rows_of = collections.Counter((*row, "own") for row in rows)
    assert all(count <= 3 * rows_of[row] for row, count in taken.items())
    assert abs(sum(len(row[2].split()) * count for row, count in taken.items() if row[2]) - 8 * 60) <= 4 * 60
    assert {row[0] for row in taken} >= {None, 1}
    assert pack(spark, mixed, "").count() >= sum(taken.values())


@pytest.mark.parametrize("stage", [keep_clean, keep_one_of_each_group, redact_personal_data, mix, pack])
def test_stages_on_an_empty_table(spark, stage):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert stage(spark, docs, "").count() == 0


def test_repeats_within_a_document_are_sent_once():
    windows, marks = distinct_windows(rolled(hashed_words([b"-"] * 1000), BLOCK))
    assert len(windows) == 1 and marks.tolist() == [1]
