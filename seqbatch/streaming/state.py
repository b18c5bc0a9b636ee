"""Keyed state of the upload streams.

State is kept per upload, per block of chunks and per open session, so a micro-batch reads
and writes only what its own events touch, however large an upload has become.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming import StatefulProcessor

from seqbatch.functions.shipping import ship_by_value

UPLOAD = ("batch_id string, chunks_total long, chunks_received long, bytes_done long, last_us long, completed_us long")
UPLOAD_ROW = f"upload_id string, {UPLOAD}, completion_moved boolean"

#: Chunks with neighbouring numbers that share one entry of the state, which takes one call to read and one to write.
BLOCK = 256
#: The blocks of an upload, the latest time in each, and the chunks of the first one.
BLOCKS = "blocks array<long>, latest array<long>, first binary"
NEW_UPLOAD = (None, 0, 0, 0, None, None, False, [], [], b"")
#: What is known of an accepted chunk, all whole numbers.
CHUNK = ("chunk_index", "ts_us", "event_id", "size_bytes")


def first_acceptances(chunks: np.ndarray) -> np.ndarray:
    """The row of every chunk with the smallest time, then event id, by chunk number; columns as in ``CHUNK``."""
    chunks = chunks[np.lexsort((chunks[:, 2], chunks[:, 1], chunks[:, 0]))]
    first = np.ones(len(chunks), bool)
    first[1:] = chunks[1:, 0] != chunks[:-1, 0]
    return chunks[first]


def unpacked(chunks: bytes) -> np.ndarray:
    return np.frombuffer(bytes(chunks), np.int64).reshape(-1, len(CHUNK))


def by_block(chunks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Chunks in the order of their numbers, cut into blocks."""
    blocks = chunks[:, 0] // BLOCK
    starts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(chunks)]
    return ((int(blocks[start]), chunks[start:end]) for start, end in zip(starts, starts[1:]) if start < end)


def arrivals(rows: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Every upload among some events: its id, batch, largest total, and first acceptances by chunk number."""
    events = pd.concat(rows, ignore_index=True)
    owner, uploads = pd.factorize(events["upload_id"], use_na_sentinel=False)
    order = np.argsort(owner, kind="stable")
    starts = np.searchsorted(owner[order], np.arange(len(uploads)))
    totals = np.maximum.reduceat(events["total_chunks"].to_numpy("int64")[order], starts)
    batches = events["batch_id"].to_numpy(object)[order[starts]]
    order = order[events["accepted"].to_numpy(bool)[order]]
    chunks = np.column_stack([events[name].to_numpy("int64")[order] for name in CHUNK])
    parts = np.split(chunks, np.searchsorted(owner[order], np.arange(1, len(uploads))))
    for upload_id, batch_id, total, part in zip(uploads, batches, totals.tolist(), parts):
        yield (None if pd.isna(upload_id) else upload_id), (None if pd.isna(batch_id) else batch_id), total, first_acceptances(part)


class UploadState(StatefulProcessor):
    """Progress of uploads from their chunk events, in any order of arrival.

    A chunk counts from its first acceptance (smallest time, then event id).  An
    upload is complete at the time when its accepted chunks reach the largest
    total seen; a late event can move that time, and a larger total takes it back.
    ``settle_ms`` after an upload was completed its chunks are dropped from the
    state.  One small row stays, so whatever comes later changes nothing.

    A key stands for a share of all uploads, since a call for every single one
    would cost far more than its events.  An upload's row holds the chunks of one
    block too, which are all that most uploads have; other blocks have entries of their own.
    """

    def __init__(self, settle_ms: int) -> None:
        self.settle_ms = settle_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.begun = handle.getValueState("begun", "begun boolean")
        self.uploads = handle.getMapState("uploads", "upload_id string", f"{UPLOAD}, settled boolean, {BLOCKS}")
        self.chunks = handle.getMapState("chunks", "upload_id string, block long", "chunks binary")
        self.due = handle.getMapState("due", "settles_ms long", "uploads array<string>")

    def _known(self, upload_id: str, block: int) -> np.ndarray:
        return unpacked(self.chunks.getValue((upload_id, block))[0])

    def _advance(self, upload_id: str, before: tuple, new_batch: str, new_total: int, accepted: np.ndarray) -> tuple:
        """The upload's row after some events; its state is brought up to date."""
        batch_id, total, received, size_done, last, completed, settled, blocks, latest, first = before
        if settled:
            return before
        total = max(total, new_total)
        latest = dict(zip(blocks, latest))
        held = {blocks[0]: unpacked(first)} if blocks else {}
        moved = False
        for block, part in by_block(accepted):
            if block in latest and block not in held:
                held[block] = self._known(upload_id, block)
            old = held.get(block, part[:0])
            chunks = held[block] = first_acceptances(np.concatenate([old, part])) if len(old) else part
            if np.array_equal(chunks, old):
                continue
            moved = moved or len(old) > 0 and not np.array_equal(chunks[np.isin(chunks[:, 0], old[:, 0])], old)
            received += len(chunks) - len(old)
            size_done += int(chunks[:, 3].sum() - old[:, 3].sum())
            latest[block] = int(chunks[:, 1].max())
            if block == next(iter(latest)):
                first = chunks.tobytes()
            else:
                self.chunks.updateValue((upload_id, block), (chunks.tobytes(),))
        if moved or (received, total) != (before[2], before[1]):
            last = max(latest.values(), default=None)
            completed = last if 0 < total == received else None
            if 0 < total < received:
                held |= {block: self._known(upload_id, block) for block in latest if block not in held}
                completed = int(np.sort(np.concatenate([chunks[:, 1] for chunks in held.values()]))[total - 1])
        after = (batch_id or new_batch, total, received, size_done, last, completed, False, [*latest], [*latest.values()], first)
        if after != before:
            self.uploads.updateValue((upload_id,), after)
        return after

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        begun = self.begun.get()
        if not begun:
            self.begun.update((True,))
        changed, completed = [], []
        for upload_id, *events in arrivals(rows):
            before = begun and self.uploads.getValue((upload_id,))
            before = (*before[:-1], bytes(before[-1])) if before else NEW_UPLOAD
            after = self._advance(upload_id, before, *events)
            if after[:6] != before[:6]:
                changed.append((upload_id, *after[:6], after[5] != before[5]))
            if after[5] is not None and before[5] is None:
                completed.append(upload_id)
        if completed:
            settles = timerValues.getCurrentProcessingTimeInMs() + self.settle_ms
            waiting = begun and self.due.getValue((settles,))
            self.due.updateValue((settles,), ([*(waiting[0] if waiting else ()), *completed],))
            self.handle.registerTimer(settles)
        if changed:
            names = [field.split()[0] for field in UPLOAD_ROW.split(", ")]
            yield pd.DataFrame(changed, columns=names).astype({"last_us": "Int64", "completed_us": "Int64"})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        settles = expiredTimerInfo.getExpiryTimeInMs()
        for upload_id in self.due.getValue((settles,))[0]:
            *upload, settled, blocks, _, _ = self.uploads.getValue((upload_id,))
            if upload[5] is not None and not settled:
                for block in blocks[1:]:
                    self.chunks.removeKey((upload_id, block))
                self.uploads.updateValue((upload_id,), (*upload, True, [], [], b""))
        self.due.removeKey((settles,))
        return iter(())

    def close(self) -> None:
        pass


SESSION_ROW = "batch_id string, start_us long, end_us long, events long, uploads long, closed boolean"


class BatchSessions(StatefulProcessor):
    """Idle-gap sessions of one batch: open ones are reported whenever they
    change, and a timer reports them as closed once the watermark passes their end.

    A late event can join two sessions or begin one earlier.  The row under the
    old start is then taken back by a row without events.
    """

    def __init__(self, gap_us: int) -> None:
        self.gap_us = gap_us

    def init(self, handle) -> None:
        self.handle = handle
        self.sessions = handle.getMapState("sessions", "start_us long", "end_us long, events long, uploads array<string>")

    def _open(self) -> list[tuple]:
        return [(start[0], found[0], found[1], frozenset(found[2])) for start, found in self.sessions.iterator()]

    def _runs(self, events: pd.DataFrame) -> list[tuple]:
        """Sessions of some events by themselves."""
        events = events.sort_values("ts_us")
        run = (events["ts_us"].diff() >= self.gap_us).cumsum()
        return [(int(part["ts_us"].iloc[0]), int(part["ts_us"].iloc[-1]) + self.gap_us, len(part), frozenset(part["upload_id"]))
                for _, part in events.groupby(run)]

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        before = self._open()
        after = before
        for events in rows:
            joined: list[tuple] = []
            for start, end, count, uploads in sorted(after + self._runs(events), key=lambda session: session[:2]):
                if joined and start < joined[-1][1]:
                    first, known_end, known_count, known_uploads = joined.pop()
                    start, end, count, uploads = first, max(end, known_end), count + known_count, uploads | known_uploads
                joined.append((start, end, count, uploads))
            after = joined
        gone = {session[0] for session in before} - {session[0] for session in after}
        for start in gone:
            self.sessions.removeKey((start,))
        changed = [session for session in after if session not in before]
        for start, end, count, uploads in changed:
            self.sessions.updateValue((start,), (end, count, sorted(uploads)))
            self.handle.registerTimer(-(-end // 1000))
        yield self._rows(key, changed + [(start, start, 0, ()) for start in gone], False)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        over = [session for session in self._open() if session[1] <= expiredTimerInfo.getExpiryTimeInMs() * 1000]
        for session in over:
            self.sessions.removeKey((session[0],))
        yield self._rows(key, over, True)

    def _rows(self, key, sessions: list[tuple], closed: bool) -> pd.DataFrame:
        rows = [(key[0], start, end, count, len(uploads), closed) for start, end, count, uploads in sessions]
        return pd.DataFrame(rows, columns=["batch_id", "start_us", "end_us", "events", "uploads", "closed"])

    def close(self) -> None:
        pass


ship_by_value(__name__)
