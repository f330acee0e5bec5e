"""Pack tokenised documents into as few training sequences as possible.

Documents are dealt into groups that are packed on their own by best-fit decreasing.  A lower bound
from dual feasible functions shows how many sequences each group needs at least.  A group that
meets its bound is finished.  The others exchange their documents and are packed again, as long as
that saves sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baize.llm.scratch import written
from baize.llm.tokens import encoder, parts

# Pieces in a group, on average: enough to fill sequences well, few enough for one task.
GROUP = 50_000
# Most times that groups exchange documents.
EXCHANGES = 3

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PACKED = f"{PIECES}, sequence_id bigint, offset bigint, gap bigint"


def _cut(path: str, size: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode_to_numpy
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = [encode(part, allowed_special="all") for part in parts(text.as_py() or "")]
                ids = np.concatenate([*ids, [end_id]]).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece: longest first, into the fullest that has room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set if a sequence has room for exactly r more
    count = 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at = size, count
            count += 1
        sequence[i], offset[i] = at, size - room
        if room > length:
            with_room[room - length].append(at)
            rooms |= 1 << (room - length)
    return sequence, offset


def fewest(lengths: np.ndarray, size: int) -> int:
    """A number of sequences that no packing can beat.

    For each e up to half the size, pieces longer than size - e count as a whole sequence, pieces
    shorter than e as nothing, and others as their length.  Each of these weights is a dual
    feasible function: pieces that fit in one sequence never weigh more than one.
    """
    number = np.bincount(lengths, minlength=size + 1)
    count, total = np.cumsum(number), np.cumsum(number * np.arange(size + 1))
    e = np.arange(size // 2 + 1)
    long = count[-1] - count[size - e]
    middle = total[size - e] - np.where(e > 0, total[np.maximum(e - 1, 0)], 0)
    return int(np.max(-(-(long * size + middle) // size)))


def _pack(size: int):
    def run(group: pa.Table) -> pa.Table:
        lengths = group.column("length").to_numpy()
        sequence, offset = best_fit(lengths, size)
        gap = int(sequence.max()) + 1 - fewest(lengths, size)
        number = group.column("group_id").to_numpy() * (1 << 32) + sequence
        out = group.select(["doc_id", "piece", "start", "length", "ids_crc32"])
        for name, values in (("sequence_id", number), ("offset", offset), ("gap", np.full(len(lengths), gap))):
            out = out.append_column(name, pa.array(values, pa.int64()))
        return out

    return run


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``size`` tokens.

    ``docs`` has ``doc_id`` (unique, not null) and ``text`` (null counts as empty).  Each document
    is its tokens followed by ``end_id``.  Only documents longer than a sequence are cut; all their
    pieces are full but the first.  Returns a row per piece: ``doc_id``, ``piece`` (from 0),
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` in the sequence, without gaps
    from 0.  An empty table gives an empty one.
    """
    pieces = written(docs.select("doc_id", "text").mapInArrow(_cut(vocabulary, size, end_id), PIECES), "pieces")
    columns = pieces.columns

    def packed(table: DataFrame, turn: int, groups: int) -> DataFrame:
        dealt = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)) + F.lit(turn << 24)
        return written(table.select(*columns, dealt.alias("group_id")).groupBy("group_id").applyInArrow(_pack(size), PACKED), "packed")

    def sequences(table: DataFrame) -> int:
        return table.where("offset = 0").count()

    result = packed(pieces, 0, max(1, -(-pieces.count() // GROUP)))
    finished = []
    for turn in range(1, EXCHANGES + 1):
        open_groups = result.where("gap > 0").select(F.shiftright("sequence_id", 32)).distinct().count()
        if open_groups < 2:
            break
        before = result.where("gap > 0")
        again = packed(before, turn, open_groups)
        if sequences(again) >= sequences(before):
            break
        finished.append(result.where("gap = 0"))
        result = again
    for table in finished:
        result = result.union(table)
    return result.drop("gap")
