"""Packing of tokenised examples into training sequences of a fixed length.

Every example is a vector of tokens, segments and loss-bearing tokens, and a
sequence has a limit for each.  The next example of an open sequence is the one
whose vector has the largest dot product with the room that is left, so that
examples rich in what is plentiful go in first.  When nothing fits whole, an
example is cut to fill the sequence.

Each task packs its own rows and holds a bounded number of waiting examples;
nothing is shuffled.  The last sequence of a task is cut into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqbatch.llm.common import slices

#: Examples that wait at most before sequences are filled.
WAITING = 1024
#: How byte-level vocabularies of this family cut a text before merging, and their one special string.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SPECIAL = "<|endoftext|>"


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The encoder of a rank file; the special string has the id after the last rank."""
    with open(path, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


@dataclass
class Limits:
    """What one sequence may hold; by default as many segments as tokens, so that short texts fill it."""

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048


class Packer:
    """Fills sequences from a bounded pool of waiting examples.

    An example is (key, start, ids, loss mask); ``pieces`` collects
    (key, start, ids, sequence number, offset).
    """

    def __init__(self, limits: Limits, fill_from: int = 32):
        self.limits = limits
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.fill_from = fill_from
        self.waiting: list[tuple] = []
        self.vectors = np.zeros((0, 3))
        self.added: list[tuple] = []
        self.pieces: list[tuple] = []
        self.sequences = 0

    def add(self, key, start: int, ids: np.ndarray, loss: np.ndarray) -> None:
        """Take an example; parts that fill a sequence alone are placed at once."""
        limit = self.limits.tokens
        while len(ids) >= limit and loss[:limit].sum() <= self.limits.loss_tokens:
            self.pieces.append((key, start, ids[:limit], self.sequences, 0))
            self.sequences += 1
            key, start, ids, loss = key, start + limit, ids[limit:], loss[limit:]
        if len(ids):
            self.added.append((key, start, ids, loss))
        if len(self.waiting) + len(self.added) >= WAITING:
            self.fill(WAITING // 2)

    def fill(self, leave: int = 0) -> None:
        """Fill sequences until at most ``leave`` examples wait."""
        if self.added:
            new = np.array([(len(e[2]), 1, e[3].sum()) for e in self.added], float) / self.room
            self.waiting += self.added
            self.vectors = np.concatenate([self.vectors, new])
            self.added = []
        while len(self.waiting) > leave:
            self.one_sequence()

    def one_sequence(self) -> None:
        left, taken, gone, offset = np.ones(3), [], [], 0
        open_ = np.ones(len(self.waiting), bool)
        while True:
            fits = open_ & (self.vectors <= left + 1e-9).all(axis=1)
            if fits.any():
                best = int(np.argmax(np.where(fits, self.vectors @ left, -1)))
                taken.append(self.waiting[best])
                left = left - self.vectors[best]
                open_[best] = False
                gone.append(best)
                continue
            gap = round(left[0] * self.room[0])
            rest = np.flatnonzero(open_)
            if gap < self.fill_from or left[1] * self.room[1] < 0.5 or not len(rest):
                break
            best = int(rest[np.argmax(self.vectors[rest] @ left)])
            key, start, ids, loss = self.waiting[best]
            allowed = int(np.searchsorted(np.cumsum(loss), round(left[2] * self.room[2]), side="right"))
            size = min(gap, allowed, len(ids) - 1)
            if size < 1:
                break
            taken.append((key, start, ids[:size], loss[:size]))
            left = left - np.array([size, 1, loss[:size].sum()]) / self.room
            self.waiting[best] = (key, start + size, ids[size:], loss[size:])
            self.vectors[best] = np.array([len(ids) - size, 1, loss[size:].sum()]) / self.room
            open_[best] = False
        total = sum(len(e[2]) for e in taken)
        if len(gone) == len(self.waiting) and total < self.limits.tokens:
            self.last_sequences(taken, total)
        else:
            for key, start, ids, _ in taken:
                self.pieces.append((key, start, ids, self.sequences, offset))
                offset += len(ids)
            self.sequences += 1
        stay = np.ones(len(self.waiting), bool)
        stay[gone] = False
        self.waiting = [e for e, kept in zip(self.waiting, stay) if kept]
        self.vectors = self.vectors[stay]

    def last_sequences(self, taken: list[tuple], total: int) -> None:
        """Cut what is left into sequences whose lengths are powers of two."""
        size, offset = 1 << (total.bit_length() - 1), 0
        for key, start, ids, _ in taken:
            while len(ids):
                part = ids[:size - offset]
                self.pieces.append((key, start, part, self.sequences, offset))
                start, ids, offset, total = start + len(part), ids[len(part):], offset + len(part), total - len(part)
                if offset == size:
                    self.sequences, offset = self.sequences + 1, 0
                    size = 1 << (total.bit_length() - 1) if total else 0


PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "loss_tokens long, ids binary")


def pack_documents(docs: DataFrame, vocabulary: str, limits: Limits = Limits(), end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text", with_ids: bool = True) -> DataFrame:
    """Tokenise whole documents, end each with ``end_id`` and pack them.

    ``vocabulary`` is the path of a byte-level rank file, readable on every worker.
    Per piece: its document's id, where the piece starts in the document's ids,
    its length, the CRC-32 of its ids (little-endian 32-bit), the document's
    token count, the sequence and the offset there, its loss-bearing tokens and
    the ids (null unless ``with_ids``).  Every token but a document's first is
    predicted and so bears loss.  A null or empty text is its end id alone; a
    repeated row is packed again as a document of its own.  Columns other than
    the id and the text are not read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = encoding(vocabulary), Packer(limits)
        first_sequence = TaskContext.get().partitionId() << 36
        end = np.array([end_id], "<u4")

        def packed() -> pa.RecordBatch:
            pieces, packer.pieces = packer.pieces, []
            long = lambda values: pa.array(list(values), pa.int64())
            return pa.record_batch({
                id_column: pa.array([p[0][0] for p in pieces], id_type),
                "start": long(p[1] for p in pieces), "length": long(len(p[2]) for p in pieces),
                "ids_crc32": long(zlib.crc32(p[2]) for p in pieces), "doc_tokens": long(p[0][1] for p in pieces),
                "sequence_id": long(first_sequence + p[3] for p in pieces), "offset": long(p[4] for p in pieces),
                "loss_tokens": long(len(p[2]) - (p[1] == 0) for p in pieces),
                "ids": pa.array([p[2].tobytes() if with_ids else None for p in pieces], pa.binary()),
            })

        id_type = pa.int64()
        for batch in slices(batches, 1):
            id_type = batch.schema.field(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encoder.encode_to_numpy(text or "", allowed_special="all"), end)
                loss = np.ones(len(ids), np.int64)
                loss[0] = 0
                packer.add((key, len(ids)), 0, ids, loss)
            if packer.pieces:
                yield packed()
        packer.fill()
        if packer.pieces:
            yield packed()

    rows = docs.select(F.col(id_column), F.col(text_column).cast("string"))
    return rows.mapInArrow(pack, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, {PIECES}")
