"""Plain Python statements of what the jobs return, used as the expected
side in tests.  Each works row by row over pandas copies of the landed
tables and follows the job's definition directly, with no shared code."""

from __future__ import annotations

import collections
import functools
import math

import pandas as pd
import pyarrow.parquet as pq


def table(folder: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


def blank(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v == ""


def missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def manifest(folder: str) -> list[dict]:
    rows = table(folder, "manifest_rows")
    rows = rows.astype(object).where(rows.notna(), None)
    seen, out = set(), []
    for r in rows.to_dict("records"):
        key = (r["manifest_path"], r["row_no"])
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def folder_of(path: str) -> str:
    return path.rsplit("/", 1)[0] if "/" in path else ""


def resolve(manifest_path: str, written: str) -> str:
    full = written if written.startswith("/") else f"{folder_of(manifest_path)}/{written}"
    parts: list[str] = []
    for p in full.split("/"):
        if p in ("", "."):
            continue
        if p == "..":
            if parts:
                parts.pop()
            continue
        parts.append(p)
    return "/" + "/".join(parts)


def listing(folder: str) -> dict[str, int]:
    rf = table(folder, "read_files")
    return dict(zip(rf["path"], rf["length"].astype(int)))


def read_extension_rows(folder: str) -> list[tuple]:
    ok = (".fastq", ".fq", ".fastq.gz", ".fq.gz")
    out = set()
    for r in manifest(folder):
        for mate, col in ((1, "reads_1"), (2, "reads_2")):
            v = r.get(col)
            if mate == 2 and blank(v):
                continue
            if v is None or not v.endswith(ok):
                out.add((r["manifest_path"], r["row_no"], mate, v))
    return sorted(out, key=repr)


def ont_reads_2_rows(folder: str) -> list[tuple]:
    files = listing(folder)
    out = set()
    for r in manifest(folder):
        v = r.get("reads_2")
        if r.get("instrument_platform") == "ont" and not blank(v):
            p = resolve(r["manifest_path"], v)
            if p in files:
                out.add((r["manifest_path"], r["row_no"], p))
    return sorted(out, key=repr)


def file_presence_rows(folder: str) -> list[tuple]:
    files = listing(folder)
    out = set()
    for r in manifest(folder):
        needed = [(1, r.get("reads_1"))]
        if r.get("instrument_platform") == "illumina" and r.get("reads_2") is not None:
            needed.append((2, r.get("reads_2")))
        for mate, v in needed:
            if v is None:
                out.add((r["manifest_path"], r["row_no"], mate, None, "not_a_file"))
                continue
            p = resolve(r["manifest_path"], v)
            if p not in files:
                out.add((r["manifest_path"], r["row_no"], mate, p, "not_a_file"))
            elif files[p] == 0:
                out.add((r["manifest_path"], r["row_no"], mate, p, "empty_file"))
    return sorted(out, key=repr)


def duplicate_read_name_rows(folder: str) -> list[tuple]:
    seen: dict[tuple, set] = {}
    for r in manifest(folder):
        for mate, col in ((1, "reads_1"), (2, "reads_2")):
            v = r.get(col)
            if mate == 2 and blank(v):
                continue
            if v is None:
                continue
            base = v.rsplit("/", 1)[-1]
            seen.setdefault((r["manifest_path"], mate, base), set()).add(r["row_no"])
    return sorted(((m, mate, b, len(rows), f"dup_reads_{mate}") for (m, mate, b), rows in seen.items()
                   if len(rows) >= 2), key=repr)


def resolved_rows(folder: str) -> list[tuple]:
    out = set()
    for r in manifest(folder):
        for mate, col in ((1, "reads_1"), (2, "reads_2")):
            v = r.get(col)
            if not blank(v):
                out.add((r["manifest_path"], r["row_no"], mate, v, resolve(r["manifest_path"], v)))
    return sorted(out, key=repr)


def used_files(r: dict) -> list[tuple[int, str]]:
    used = [] if r.get("reads_1") is None else [(1, r["reads_1"])]
    if r.get("instrument_platform") == "illumina" and not blank(r.get("reads_2")):
        used.append((2, r["reads_2"]))
    return used


def active_file_rows(folder: str) -> list[tuple]:
    files = listing(folder)
    out = set()
    for r in manifest(folder):
        for mate, v in used_files(r):
            if blank(v):
                continue
            p = resolve(r["manifest_path"], v)
            out.add((r["manifest_path"], r["row_no"], mate, p, p in files, files.get(p)))
    return sorted(out, key=repr)


def files_to_upload_rows(folder: str) -> list[tuple]:
    files = listing(folder)
    per_manifest: dict[str, list] = {}
    for r in manifest(folder):
        for mate, v in ([(1, r.get("reads_1"))] + [m for m in used_files(r) if m[0] == 2]):
            per_manifest.setdefault(r["manifest_path"], []).append((r["row_no"], mate, v, r))
    out = []
    for m, items in per_manifest.items():
        for pos, (row_no, mate, v, r) in enumerate(sorted(items, key=lambda x: (x[0], x[1])), start=1):
            p = None if v is None else resolve(m, v)
            control = None if r.get("control") is None else r["control"].upper()
            organism = r.get("specimen_organism")
            organism = "mycobacteria" if organism is None else organism
            out.append((m, pos, r.get("sample_name"), mate, p, None if p is None else p.rsplit("/", 1)[-1],
                        files.get(p), control, organism, None if p in files else "missing"))
    return sorted(out, key=repr)


def permission_rows(folder: str) -> list[tuple]:
    out = []
    for r in manifest(folder):
        control = {"positive": True, "negative": False}.get(r.get("control"))
        organism = r.get("specimen_organism")
        out.append((r["manifest_path"], r["row_no"], r.get("sample_name"), control, r.get("collection_date"),
                    r.get("country"), r.get("subdivision"), r.get("district"), r.get("instrument_platform"),
                    "mycobacteria" if organism is None else organism))
    return sorted(out, key=repr)


def batch_payload_rows(folder: str) -> list[tuple]:
    first: dict[str, dict] = {}
    for r in manifest(folder):
        m = r["manifest_path"]
        if m not in first or r["row_no"] < first[m]["row_no"]:
            first[m] = r
    out = []
    for m, r in first.items():
        name = r.get("batch_name")
        if name is None or name in ("", " "):
            name = f"batch_{r.get('collection_date')}" if r.get("collection_date") is not None else None
        out.append((m, name, r.get("collection_date"), r.get("instrument_platform"), r.get("country"),
                    r.get("amplicon_scheme")))
    return sorted(out, key=repr)


S1, S2 = "_1.fastq.gz", "_2.fastq.gz"
FASTQ_ENDINGS = (".fastq", ".fq", ".fastq.gz", ".fq.gz")


def mate_files(folder: str) -> dict[tuple[str, str], dict[int, str]]:
    rf = table(folder, "read_files")
    found: dict[tuple[str, str], dict[int, str]] = {}
    for path, name in set(zip(rf["path"], rf["name"])):
        for mate, sfx in ((1, S1), (2, S2)):
            if name.endswith(sfx):
                found.setdefault((folder_of(path), name.replace(sfx, "")), {})[mate] = path
    return found


def unmatched_rows(folder: str) -> list[tuple]:
    out = []
    for (f, s), mates in mate_files(folder).items():
        if len(mates) == 1:
            (mate, path), = mates.items()
            out.append((f, s, 3 - mate, path))
    return sorted(out, key=repr)


def single_read_rows(folder: str) -> list[tuple]:
    rf = table(folder, "read_files")
    out = []
    for path, name in set(zip(rf["path"], rf["name"])):
        if name.endswith(".fastq.gz") and not name.endswith((S1, S2)):
            out.append((path, folder_of(path), name.replace(".fastq.gz", ""), path, ""))
    return sorted(out, key=repr)


def batch_rows(folder: str) -> list[tuple]:
    per_folder: dict[str, list] = {}
    for (f, s), mates in mate_files(folder).items():
        if len(mates) == 2:
            per_folder.setdefault(f, []).append((mates[1].encode("utf-8"), s))
    out = []
    for f, pairs in per_folder.items():
        pairs.sort()
        for rank, (_, s) in enumerate(pairs, start=1):
            batch = (rank - 1) // 50 + 1
            out.append((f, s, batch, "output.csv" if len(pairs) <= 50 else f"output_{batch}.csv"))
    return sorted(out, key=repr)


def build_report_rows(folder: str) -> list[tuple]:
    per: dict[str, list] = {}
    for f, _s, batch, name in batch_rows(folder):
        per.setdefault(f, []).append((batch, name))
    out = []
    for f, items in per.items():
        names = sorted(set(items))
        out.append((f, len(names), len(items), tuple(n for _, n in names)))
    return sorted(out, key=repr)


def stray_rows(folder: str) -> list[tuple]:
    rf = table(folder, "read_files")
    reads = {p for p, n in zip(rf["path"], rf["name"]) if n.endswith(FASTQ_ENDINGS)}
    named = set()
    for r in manifest(folder):
        for col in ("reads_1", "reads_2"):
            if not blank(r.get(col)):
                named.add(resolve(r["manifest_path"], r[col]))
    listed = set(rf["path"])
    return sorted([(p, "stray") for p in reads - named] + [(p, "missing") for p in named - listed], key=repr)


@functools.cache
def file_lines(folder: str) -> dict[str, list[str]]:
    fl = table(folder, "fastq_lines").drop_duplicates(["file_path", "line_no"]).sort_values(["file_path", "line_no"])
    out: dict[str, list[str]] = {}
    for path, value in zip(fl["file_path"], fl["value"]):
        out.setdefault(path, []).append(value)
    return out


def malformed_rows(folder: str) -> list[tuple]:
    out = []
    for path, lines in file_lines(folder).items():
        if len(lines) % 4:
            out.append((path, None, "truncated"))
        for i in range(len(lines) // 4):
            h, s, p, q = (x[:-1] if x.endswith("\r") else x for x in lines[4 * i: 4 * i + 4])
            if not h.startswith("@"):
                out.append((path, i + 1, "header"))
            if not p.startswith("+"):
                out.append((path, i + 1, "plus"))
            if s == "" or any(c not in "ACGTNacgtn" for c in s):
                out.append((path, i + 1, "bases"))
            if len(q) != len(s):
                out.append((path, i + 1, "length"))
    return sorted(out, key=repr)


def renamed_header_rows(folder: str) -> list[tuple]:
    return sorted(((path, i + 1, lines[4 * i], f"@{i + 1}")
                   for path, lines in file_lines(folder).items() for i in range(len(lines) // 4)), key=repr)


def _sample_files(folder: str):
    files = listing(folder)
    counts = {p: len(v) for p, v in file_lines(folder).items()}
    for r in manifest(folder):
        used = []
        for mate, v in used_files(r):
            if not blank(v):
                p = resolve(r["manifest_path"], v)
                used.append((p, counts.get(p, 0), files.get(p)))
        yield r, used


def reads_per_sample_rows(folder: str) -> list[tuple]:
    return sorted(((r["manifest_path"], r["row_no"], r.get("sample_name"), len(used),
                    sum(n // 4 for _, n, _ in used), all(n % 4 == 0 for _, n, _ in used))
                   for r, used in _sample_files(folder)), key=repr)


def read_count_rows(folder: str) -> list[tuple]:
    out = []
    for r, used in _sample_files(folder):
        bad = sum(1 for _, n, length in used if n % 4 != 0 or (n == 0 and (length or 0) > 0))
        reads = sum(n // 4 for _, n, _ in used) if bad == 0 else None
        out.append((r["manifest_path"], r["row_no"], r.get("sample_name"), len(used), reads, bad))
    return sorted(out, key=repr)


K = 31
_DIGITS = str.maketrans("ACGT", "0123")
_COMPLEMENT = str.maketrans("ACGT", "TGCA")


def canonical_kmers(sequence: str, k: int = K) -> set[str]:
    """Canonical k-mers (the smaller of a k-mer and its reverse complement
    as text) over A/C/G/T, upper-cased first."""
    s = sequence.upper()
    out = set()
    for i in range(len(s) - k + 1):
        w = s[i:i + k]
        if all(c in "ACGT" for c in w):
            out.add(min(w, w.translate(_COMPLEMENT)[::-1]))
    return out


@functools.cache
def host_kmers(folder: str) -> set[str]:
    out: set[str] = set()
    for seq in table(folder, "host_contigs")["sequence"]:
        out |= canonical_kmers(seq)
    return out


@functools.cache
def host_flag_rows(folder: str) -> list[tuple]:
    host = host_kmers(folder)
    out = []
    for path, lines in file_lines(folder).items():
        for i in range(len(lines) // 4):
            n = len(canonical_kmers(lines[4 * i + 1]) & host)
            out.append((path, i + 1, n, n >= 1))
    return sorted(out, key=repr)


def _removed(folder: str) -> tuple[dict[str, list[str]], dict[str, set[int]]]:
    lines = file_lines(folder)
    host = {(p, r) for p, r, _, is_host in host_flag_rows(folder) if is_host}
    mates: dict[str, set[str]] = {}
    for r in manifest(folder):
        used = [v for _, v in used_files(r) if not blank(v)]
        if r.get("instrument_platform") == "illumina" and len(used) == 2:
            a, b = (resolve(r["manifest_path"], v) for v in used)
            mates.setdefault(a, set()).add(b)
            mates.setdefault(b, set()).add(a)
    removed: dict[str, set[int]] = {p: set() for p in lines}
    for p, rec in host:
        removed[p].add(rec)
        for other in mates.get(p, ()):
            if other in lines and rec <= len(lines[other]) // 4:
                removed[other].add(rec)
    return lines, removed


def removal_rows(folder: str) -> list[tuple]:
    lines, removed = _removed(folder)
    return sorted(((p, len(v) // 4, len(removed[p]), len(v) // 4 - len(removed[p])) for p, v in lines.items()),
                  key=repr)


def clean_read_rows(folder: str) -> list[tuple]:
    lines, removed = _removed(folder)
    out = []
    for p, v in lines.items():
        ordinal = 0
        for i in range(len(v) // 4):
            if i + 1 in removed[p]:
                continue
            ordinal += 1
            out.append((p, ordinal, f"@{ordinal}", v[4 * i + 1], "+", v[4 * i + 3]))
    return sorted(out, key=repr)


def _line_clean_counts(folder: str):
    counts = {p: (rin, rout) for p, rin, _, rout in removal_rows(folder)}
    for r in manifest(folder):
        files = [resolve(r["manifest_path"], v) for _, v in used_files(r) if not blank(v)]
        yield r, [counts.get(p) for p in files]


def clean_summary_rows(folder: str) -> list[tuple]:
    per_line = []
    for r, counts in _line_clean_counts(folder):
        rin = sum(c[0] for c in counts if c)
        rout = sum(c[1] for c in counts if c)
        per_line.append((r["manifest_path"], r["row_no"], rin, rout))
    out = [(m, n, a, b, a - b) for m, n, a, b in per_line]
    for m in {x[0] for x in per_line}:
        a = sum(x[2] for x in per_line if x[0] == m)
        b = sum(x[3] for x in per_line if x[0] == m)
        out.append((m, None, a, b, a - b))
    a, b = sum(x[2] for x in per_line), sum(x[3] for x in per_line)
    out.append((None, None, a, b, a - b))
    return sorted(out, key=repr)


def clean_stats_rows(folder: str) -> list[tuple]:
    out = []
    for r, counts in _line_clean_counts(folder):
        rin = sum(c[0] for c in counts if c)
        cleaned = any(c is not None for c in counts)
        rout = sum(c[1] for c in counts if c) if cleaned else rin
        out.append((r["manifest_path"], r["row_no"], rin, rout, rin - rout, cleaned))
    return sorted(out, key=repr)


def uploads(folder: str) -> list[dict]:
    return table(folder, "uploads").to_dict("records")


def planned_chunks(size: int, chunk: int) -> int:
    return 0 if size <= 0 else -(-size // chunk)


def plan_mismatch_rows(folder: str) -> list[tuple]:
    plan = {u["upload_id"]: (int(u["size_bytes"]), int(u["chunk_size"])) for u in uploads(folder)}
    bad: dict[str, int] = {}
    seen = set()
    for e in table(folder, "chunk_events").to_dict("records"):
        if e["upload_id"] not in plan:
            continue
        seen.add(e["upload_id"])
        size, chunk = plan[e["upload_id"]]
        n = planned_chunks(size, chunk)
        i = int(e["chunk_index"])
        wrong = int(e["total_chunks"]) != n or not 0 <= i < n
        if not wrong:
            start = i * chunk
            wrong = int(e["size_bytes"]) != min(start + chunk, size) - start
        bad[e["upload_id"]] = bad.get(e["upload_id"], 0) + int(wrong)
    return sorted(((u, planned_chunks(*plan[u]), c) for u, c in bad.items() if c > 0), key=repr)


def content_type_rows(folder: str) -> list[tuple]:
    return sorted(((u["upload_id"], "application/gzip" if u["file_path"].endswith(".gz") else "text/plain")
                   for u in uploads(folder)), key=repr)


def session_rows(folder: str) -> list[tuple]:
    per: dict[str, list] = {}
    for u in uploads(folder):
        per.setdefault(u["batch_id"], []).append(u)
    out = []
    for b, us in per.items():
        us.sort(key=lambda u: (u["started_at"], u["upload_id"]))
        out.append((b, len(us), sum(int(u["size_bytes"]) for u in us),
                    tuple(u["file_path"].rsplit("/", 1)[-1] for u in us)))
    return sorted(out, key=repr)


def mapping_rows(folder: str) -> list[tuple]:
    per: dict[tuple, list] = {}
    for u in uploads(folder):
        per.setdefault((u["batch_id"], u["sample_id"]), []).append(u)
    out = []
    for (b, s), us in per.items():
        last = max(us, key=lambda u: (u["started_at"], u["upload_id"]))
        out.append((b, s, last["sample_name"], len(us)))
    return sorted(out, key=repr)


def spread_rows(folder: str) -> list[tuple]:
    per: dict[str, list] = {}
    for u in uploads(folder):
        per.setdefault(u["batch_id"], []).append(u)
    out = []
    for b, us in per.items():
        first: dict[str, object] = {}
        for u in us:
            first[u["sample_id"]] = min(first.get(u["sample_id"], u["started_at"]), u["started_at"])
        samples = sorted(first, key=lambda s: (first[s], s))
        if len(us) != 2 * len(samples):
            continue
        us.sort(key=lambda u: (u["started_at"], u["upload_id"]))
        for k, u in enumerate(us, start=1):
            out.append((u["upload_id"], b, samples[-(-k // 2) - 1]))
    return sorted(out, key=repr)


def remote_match_rows(folder: str) -> list[tuple]:
    paths: dict[tuple[str, str], list] = {}
    for r in manifest(folder):
        for col in ("reads_1", "reads_2"):
            if not blank(r.get(col)):
                key = (resolve(r["manifest_path"], r[col]), r.get("sample_name"))
                paths.setdefault(key, []).append((r["manifest_path"], r["row_no"]))
    out = []
    for u in uploads(folder):
        found = sorted(paths.get((u["file_path"], u["sample_name"]), []))
        m, n = found[0] if found else (None, None)
        out.append((u["upload_id"], m, n, bool(found)))
    return sorted(out, key=repr)


MAX_ATTEMPTS = 3


def _chunk_states(folder: str):
    events = table(folder, "chunk_events").drop_duplicates(["event_id"]).to_dict("records")
    accepted: dict[str, set[int]] = {}
    failed_attempts: dict[tuple[str, int], set[int]] = {}
    attempts: dict[tuple[str, int], set[int]] = {}
    for e in events:
        key = (e["upload_id"], int(e["chunk_index"]))
        attempts.setdefault(key, set()).add(int(e["attempt"]))
        if e["status_code"] < 400:
            accepted.setdefault(e["upload_id"], set()).add(int(e["chunk_index"]))
        else:
            failed_attempts.setdefault(key, set()).add(int(e["attempt"]))
    failed = {k for k, a in failed_attempts.items()
              if len(a) >= MAX_ATTEMPTS and k[1] not in accepted.get(k[0], set())}
    return accepted, failed, attempts


def file_status_rows(folder: str) -> list[tuple]:
    accepted, failed, _ = _chunk_states(folder)
    failed_uploads = {u for u, _ in failed}
    out = []
    for u in uploads(folder):
        n = planned_chunks(int(u["size_bytes"]), int(u["chunk_size"]))
        got = len(accepted.get(u["upload_id"], set()))
        status = "COMPLETE" if got == n else "FAILED" if u["upload_id"] in failed_uploads else "IN_PROGRESS"
        out.append((u["upload_id"], u["batch_id"], got, n, status))
    return out


def batch_state_rows(folder: str) -> list[tuple]:
    per: dict[str, list[str]] = {}
    for _, b, _, _, status in file_status_rows(folder):
        per.setdefault(b, []).append(status)
    out = []
    for b, st in per.items():
        status = "FAILED" if "FAILED" in st else "COMPLETE" if all(s == "COMPLETE" for s in st) else "IN_PROGRESS"
        out.append((b, len(st), st.count("COMPLETE"), st.count("FAILED"), st.count("IN_PROGRESS"), status))
    return sorted(out, key=repr)


def delivery_rows(folder: str) -> list[tuple]:
    accepted, failed, attempts = _chunk_states(folder)
    out = []
    for u in uploads(folder):
        uid = u["upload_id"]
        n = planned_chunks(int(u["size_bytes"]), int(u["chunk_size"]))
        first_failed = min([i for v, i in failed if v == uid], default=None)
        for i in range(n):
            if i in accepted.get(uid, set()):
                outcome = "delivered"
            elif (uid, i) in failed:
                outcome = "failed"
            elif first_failed is not None and first_failed < i:
                outcome = "not_sent"
            else:
                outcome = "pending"
            out.append((uid, i, len(attempts.get((uid, i), set())), outcome))
    return sorted(out, key=repr)


def _first_acceptances(folder: str) -> dict[tuple[str, int], dict]:
    first: dict[tuple[str, int], dict] = {}
    for e in table(folder, "chunk_events").drop_duplicates(["event_id"]).to_dict("records"):
        if e["status_code"] < 400:
            key = (e["upload_id"], int(e["chunk_index"]))
            if key not in first or (e["ts"], e["event_id"]) < (first[key]["ts"], first[key]["event_id"]):
                first[key] = e
    return first


def metrics_rows(folder: str) -> list[tuple]:
    per: dict[str, list[dict]] = {}
    for (u, _), e in _first_acceptances(folder).items():
        per.setdefault(u, []).append(e)
    out = []
    for u in uploads(folder):
        es = per.get(u["upload_id"], [])
        done = sum(int(e["size_bytes"]) for e in es) if es else None
        speed = remaining = eta = None
        if es:
            last = max(e["ts"] for e in es)
            elapsed = (last - u["started_at"]).total_seconds()
            if elapsed > 0:
                speed = done / elapsed
                remaining = (int(u["size_bytes"]) - done) / speed
                eta = last + pd.Timedelta(seconds=remaining)
        out.append((u["upload_id"], done, speed, remaining, eta))
    return sorted(out, key=repr)


def accepted_chunk_rows(folder: str) -> list[tuple]:
    deliveries: dict[tuple[str, int], set[int]] = {}
    for e in table(folder, "chunk_events").to_dict("records"):
        if e["status_code"] < 400:
            deliveries.setdefault((e["upload_id"], int(e["chunk_index"])), set()).add(int(e["event_id"]))
    return sorted(((u, i, e["ts"], int(e["size_bytes"]), len(deliveries[(u, i)]))
                   for (u, i), e in _first_acceptances(folder).items()), key=repr)


def completion_rows(folder: str) -> list[tuple]:
    events = table(folder, "chunk_events").drop_duplicates(["event_id"]).sort_values(["ts", "event_id"])
    total: dict[str, int] = events.groupby("upload_id")["total_chunks"].max().to_dict()
    seen: dict[str, set[int]] = {}
    out: dict[str, tuple] = {}
    for e in events.to_dict("records"):
        u = e["upload_id"]
        if e["status_code"] < 400:
            seen.setdefault(u, set()).add(int(e["chunk_index"]))
        if u not in out and len(seen.get(u, ())) >= total[u] > 0:
            out[u] = (u, e["batch_id"], int(total[u]), e["ts"])
    return sorted(out.values(), key=repr)


def _guid(item: str) -> str | None:
    s = item
    if s.lower().startswith("urn:uuid:"):
        s = s[len("urn:uuid:"):]
    s = s.strip("{}").replace("-", "") if s.startswith("{") and s.endswith("}") else s.replace("-", "")
    if len(s) == 32 and all(c in "0123456789abcdefABCDEF" for c in s):
        s = s.lower()
        return f"{s[:8]}-{s[8:12]}-{s[12:16]}-{s[16:20]}-{s[20:]}"
    return None


def requests(folder: str) -> list[dict]:
    rq = table(folder, "download_requests")
    return rq.astype(object).where(rq.notna(), None).to_dict("records")


def requested_samples(folder: str) -> dict[int, list[tuple[str, str, int]]]:
    """request_id -> [(name, sample_id, mapping row_no or 0)]."""
    mapping = table(folder, "sample_mapping").drop_duplicates(["mapping_path", "row_no"]).to_dict("records")
    out: dict[int, list] = {}
    for r in requests(folder):
        rid = int(r["request_id"])
        if r["sample_ids"] is not None:
            items = list(dict.fromkeys(r["sample_ids"].strip(",").split(",")))
            ids = [_guid(i) for i in items]
            out[rid] = [] if any(i is None for i in ids) else [(i, i, 0) for i in dict.fromkeys(ids)]
        elif r["mapping_path"] is not None:
            best: dict[str, dict] = {}
            for m in mapping:
                if m["mapping_path"] == r["mapping_path"]:
                    cur = best.get(m["remote_sample_name"])
                    if cur is None or m["row_no"] > cur["row_no"]:
                        best[m["remote_sample_name"]] = m
            out[rid] = [(m["sample_name"], s, int(m["row_no"])) for s, m in best.items()]
        else:
            out[rid] = []
    return out


def _latest_status(folder: str) -> dict[str, dict]:
    latest: dict[str, dict] = {}
    for s in table(folder, "sample_status").to_dict("records"):
        cur = latest.get(s["sample_id"])
        st = None if s["status"] is None or (isinstance(s["status"], float)) else s["status"]
        s = {**s, "status": st}
        if cur is None or s["fetched_at"] > cur["fetched_at"] or (
                s["fetched_at"] == cur["fetched_at"] and cur["status"] is None and st is not None):
            latest[s["sample_id"]] = s
    return latest


def status_query_rows(folder: str) -> list[tuple]:
    latest = _latest_status(folder)
    return sorted(((rid, name, sid, latest[sid]["status"] if sid in latest else None)
                   for rid, samples in requested_samples(folder).items() for name, sid, _ in samples), key=repr)


def status_line_rows(folder: str) -> list[tuple]:
    return sorted(((rid, sid, f"{name} \t{'None' if st is None else st}")
                   for rid, name, sid, st in status_query_rows(folder)), key=repr)


def metadata_rows(folder: str) -> list[tuple]:
    best: dict[str, dict] = {}
    for s in table(folder, "sample_status").to_dict("records"):
        cur = best.get(s["sample_id"])
        key = (s["fetched_at"], len(s["payload"]), [-b for b in s["payload"].encode("utf-8")])
        if cur is None or key > cur["_key"]:
            best[s["sample_id"]] = {**s, "_key": key}
    out = []
    for rid, samples in requested_samples(folder).items():
        by_name: dict[str, tuple] = {}
        for name, sid, row_no in samples:
            if name not in by_name or row_no > by_name[name][2]:
                by_name[name] = (name, sid, row_no)
        for name, sid, _ in by_name.values():
            out.append((rid, name, sid, best[sid]["payload"] if sid in best else None))
    return sorted(out, key=repr)


def request_error_rows(folder: str) -> list[tuple]:
    paths = set(table(folder, "sample_mapping")["mapping_path"])
    out = []
    for r in requests(folder):
        if r["sample_ids"] is not None:
            items = r["sample_ids"].strip(",").split(",")
            if any(_guid(i) is None for i in items):
                out.append((int(r["request_id"]), "bad_id"))
        elif r["mapping_path"] is None:
            out.append((int(r["request_id"]), "no_input"))
        elif r["mapping_path"] not in paths:
            out.append((int(r["request_id"]), "unknown_mapping"))
    return sorted(out, key=repr)


def wanted_names(r: dict) -> list[str]:
    if r["filenames"] is None:
        return []
    return list(dict.fromkeys(n for n in r["filenames"].split(",") if n.strip() != ""))


def requested_name_rows(folder: str) -> list[tuple]:
    counts: dict[str, int] = {}
    for r in requests(folder):
        for n in wanted_names(r):
            counts[n] = counts.get(n, 0) + 1
    return sorted(counts.items(), key=repr)


def latest_run(folder: str, kind: str) -> dict[str, list[tuple[str, int]]]:
    best: dict[str, dict] = {}
    for row in table(folder, "sample_listings").to_dict("records"):
        if row["kind"] != kind:
            continue
        cur = best.get(row["sample_id"])
        if cur is None or (row["fetched_at"], row["listing_id"]) > (cur["fetched_at"], cur["listing_id"]):
            best[row["sample_id"]] = row
    out = {}
    for sid, row in best.items():
        files = [] if row["files"] is None else list(row["files"])
        top = max((int(f["run_id"]) for f in files if f["run_id"] is not None), default=None)
        out[sid] = sorted({(f["filename"], int(f["run_id"])) for f in files
                           if f["run_id"] is not None and int(f["run_id"]) == top})
    return out


def download_plan_rows(folder: str) -> list[tuple]:
    outputs, inputs = latest_run(folder, "output"), latest_run(folder, "input")
    reqs = {int(r["request_id"]): r for r in requests(folder)}
    out = set()
    for rid, samples in requested_samples(folder).items():
        r = reqs[rid]
        names = wanted_names(r)
        for name, sid, _ in samples:
            for fname, run in outputs.get(sid, []):
                if not names or any(fname == f"{sid}_{n}" for n in names):
                    tail = fname.split("_", 1)[1] if "_" in fname else ""
                    target = f"{name}.{tail}" if r["rename"] else fname.replace("_", ".", 1)
                    out.add((rid, sid, fname, run, target))
            if r["inputs"]:
                for fname, run in inputs.get(sid, []):
                    tail = fname.split("_", 1)[1] if "_" in fname else ""
                    target = f"{name}.{tail}" if r["rename"] else fname.replace("_", ".", 1)
                    out.add((rid, sid, fname, run, target))
    return sorted(out, key=repr)


def skipped_rows(folder: str) -> list[tuple]:
    outputs = latest_run(folder, "output")
    reqs = {int(r["request_id"]): r for r in requests(folder)}
    out = set()
    for rid, samples in requested_samples(folder).items():
        for n in wanted_names(reqs[rid]):
            for _, sid, _ in samples:
                if not any(f == f"{sid}_{n}" for f, _ in outputs.get(sid, [])):
                    out.add((rid, sid, n))
    return sorted(out, key=repr)


def input_target_rows(folder: str) -> list[tuple]:
    inputs = latest_run(folder, "input")
    reqs = {int(r["request_id"]): r for r in requests(folder)}
    out = []
    for rid, samples in requested_samples(folder).items():
        r = reqs[rid]
        if not r["inputs"]:
            continue
        rows = []
        for name, sid, _ in samples:
            for fname, _ in inputs.get(sid, []):
                tail = fname.split(".", 1)[1] if "." in fname else ""
                rows.append((rid, sid, fname, f"{name}.{tail}" if r["rename"] else fname))
        targets = [x[3] for x in rows]
        out.extend((*x, targets.count(x[3]) > 1) for x in rows)
    return sorted(out, key=repr)


def payload_rows(folder: str) -> list[tuple]:
    import json

    out = {}
    for s in table(folder, "sample_status").to_dict("records"):
        key = (s["sample_id"], s["fetched_at"])
        try:
            obj = json.loads(s["payload"])
        except ValueError:
            obj = None
        parsed = isinstance(obj, dict)
        obj = obj if parsed else {}
        qc = obj.get("qc") if isinstance(obj.get("qc"), dict) else {}
        reads = qc.get("reads") if isinstance(qc.get("reads"), int) and not isinstance(qc.get("reads"), bool) else None
        status = None if s["status"] is None or isinstance(s["status"], float) else s["status"]
        json_status = obj.get("status")
        out[key] = (s["sample_id"], s["fetched_at"], parsed, json_status, obj.get("specimen_organism"), reads,
                    obj.get("batch_id"), json_status == status)
    return sorted(out.values(), key=repr)


def positional_rows(folder: str) -> list[tuple]:
    lines = collections.defaultdict(set)
    for r in manifest(folder):
        lines[r["manifest_path"]].add(r["row_no"])
    ordered = sorted(uploads(folder), key=lambda u: (u["started_at"], u["upload_id"]))
    out = []
    for path, numbers in lines.items():
        prefix = path[:path.rfind("/") + 1]
        below = [u["upload_id"] for u in ordered if prefix and u["file_path"].startswith(prefix)]
        out += [(path, n, row_no, upload) for n, (row_no, upload) in enumerate(zip(sorted(numbers), below), start=1)]
    return sorted(out, key=repr)


def bad_file_rows(folder: str) -> list[tuple]:
    files = listing(folder)
    counts = {p: len(v) for p, v in file_lines(folder).items()}
    out = []
    for r in manifest(folder):
        for mate, v in used_files(r):
            if blank(v):
                continue
            p = resolve(r["manifest_path"], v)
            n = counts.get(p, 0)
            if n % 4 != 0 or (n == 0 and (files.get(p) or 0) > 0):
                out.append((r["manifest_path"], r["row_no"], mate, p, n))
    return sorted(out, key=repr)
