"""The first broken rule of each batch equals the first of the individual
rule results taken in checking order: row rules by row, then batch rules."""

from __future__ import annotations

import pytest

from seqbatch.plans import manifest_jobs as MJ
from tests import plain
from tests.frames import duck, rows_of

ROW_FIELD_RULES = [
    ("instrument_platform", MJ.BAD_PLATFORM_ROWS_SQL),
    ("collection_date", MJ.BAD_DATE_ROWS_SQL),
    ("country", MJ.BAD_COUNTRY_ROWS_SQL),
    ("specimen_organism", MJ.BAD_ORGANISM_ROWS_SQL),
    ("sample_name", MJ.EMPTY_SAMPLE_NAME_ROWS_SQL),
    ("control", MJ.BAD_CONTROL_ROWS_SQL),
]
BATCH_RULES = [
    ("dup_sample_name", MJ.DUPLICATE_SAMPLE_NAMES_SQL),
    ("one_platform", MJ.MIXED_PLATFORM_BATCHES_SQL),
    ("one_scheme", MJ.MIXED_SCHEME_BATCHES_SQL),
    ("no_scheme_for_myco", MJ.SCHEME_WITH_MYCOBACTERIA_SQL),
]


def expected_first_errors(folder: str) -> list[tuple]:
    found: dict[str, list[tuple]] = {}

    def add(manifest_path, rank, rule_id, row_no):
        found.setdefault(manifest_path, []).append((rank, rule_id, row_no))

    rank = 0
    for rule_id, sql in ROW_FIELD_RULES:
        for m, n in duck(folder, sql)[["manifest_path", "row_no"]].itertuples(index=False):
            add(m, (0, int(n), rank), rule_id, int(n))
        rank += 1
    for m, n, _ in plain.ont_reads_2_rows(folder):
        add(m, (0, n, rank), "ont_reads_2", n)
    rank += 1
    presence = {(m, n, mate): rule for m, n, mate, _, rule in plain.file_presence_rows(folder)}
    extension = {(m, n, mate) for m, n, mate, _ in plain.read_extension_rows(folder)}
    for mate in (1, 2):
        for rule_id in ("not_a_file", "empty_file", "extension"):
            keys = ({k for k in extension if k[2] == mate} if rule_id == "extension"
                    else {k for k, r in presence.items() if r == rule_id and k[2] == mate})
            for m, n, _ in keys:
                add(m, (0, n, rank), rule_id, n)
            rank += 1
    for m, n in duck(folder, MJ.SAME_READS_ROWS_SQL)[["manifest_path", "row_no"]].itertuples(index=False):
        add(m, (0, int(n), rank), "same_reads", int(n))
    batch_rank = 0
    for rule_id, sql in BATCH_RULES[:1]:
        for m in set(duck(folder, sql)["manifest_path"]):
            add(m, (1, 0, batch_rank), rule_id, None)
        batch_rank += 1
    for mate in (1, 2):
        for m in {r[0] for r in plain.duplicate_read_name_rows(folder) if r[1] == mate}:
            add(m, (1, 0, batch_rank), f"dup_reads_{mate}", None)
        batch_rank += 1
    for rule_id, sql in BATCH_RULES[1:]:
        for m in set(duck(folder, sql)["manifest_path"]):
            add(m, (1, 0, batch_rank), rule_id, None)
        batch_rank += 1
    return sorted(((m, min(v)[1], min(v)[2]) for m, v in found.items()), key=repr)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_first_error_per_batch(spark, request, which):
    folder = request.getfixturevalue(which)
    got = rows_of(MJ.first_error_per_batch(spark, folder).toPandas(), ["manifest_path", "rule_id", "row_no"])
    assert got == expected_first_errors(folder)
