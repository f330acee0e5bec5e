"""Alignment of two tokenizers over a corpus.

Two tokenizers cut a text into the same bytes at different places.  Where both cut, a group of tokens
of one stands for a group of the other; within a group, tokens whose bytes overlap are linked.  How
often two token ids are linked in the whole corpus tells which tokens correspond.

The byte offsets where tokens end are two ascending lists.  Their common values come from a galloping
intersection: runs of the shorter list drive a search into the longer one, in steps that double until
they pass the run, and then by halving.  The places found cut the token lists into groups, and the
places of a token's two ends in the other list give the range of tokens that it overlaps.

Pairs of ids are counted over the corpus.  Each document then needs the counts of its own pairs.
At most ``2**20`` pairs can each make up that share of all links; they are sent to every task.  The
rest are joined, and none of them is frequent enough to burden a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baize.llm.scratch import numbered, written
from baize.llm.tokens import encoder, parts

# Pairs that are sent to every task at most: those that make up this share of all links.
_SHARE = 1 << 20
# Values of the shorter list that are looked up together.
_RUN = 1 << 10
# Bytes of text that are aligned at once.
_TEXT = 1 << 22
_PIECE = 1 << 32


def intersect(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the common values of two ascending lists without repeats, in each of them."""
    if len(short) > len(long):
        there, here = intersect(long, short)
        return here, there
    ours, theirs, at = [], [], 0
    for begin in range(0, len(short), _RUN):
        run = short[begin : begin + _RUN]
        step = 1
        while at + step < len(long) and long[at + step] < run[-1]:
            step *= 2
        # The run lies before the place that the last step reached.
        window = long[at : at + step + 1]
        place = np.searchsorted(window, run)
        same = np.flatnonzero((place < len(window)) & (window[np.minimum(place, len(window) - 1)] == run))
        ours.append(same + begin)
        theirs.append(place[same] + at)
        at += int(place[-1])
        if at >= len(long):
            break
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *ours]), np.concatenate([empty, *theirs])


class Tokenizer:
    """Ids of texts, and the bytes that each id stands for."""

    def __init__(self, encode, pieces: list[bytes]):
        self.encode = encode
        self.pieces = pieces
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        self.marked = {mark: np.array([f"{i}{mark}" for i in range(len(pieces))], object) for mark in ",|;"}

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self.sizes[ids])

    def text(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def byte_level(path: str) -> Tokenizer:
    """A byte-level vocabulary; special tokens inside texts are plain text."""
    coder = encoder(path)
    pieces = [coder.decode_single_token_bytes(i) for i in range(coder.n_vocab)]

    def encode(text: str) -> np.ndarray:
        return np.concatenate([np.array(coder.encode_ordinary(part), np.int64) for part in parts(f" {text}")])

    return Tokenizer(encode, pieces)


@lru_cache(maxsize=2)
def piece_model(path: str) -> Tokenizer:
    """A sentencepiece model, which puts a space before each text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        pieces.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return Tokenizer(lambda text: np.array(model.encode(text), np.int64), pieces)


def align(a: Tokenizer, b: Tokenizer, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, str]:
    """The number of groups, both ids of every link, and a digest of the groups.

    Both lists of ids must stand for the same bytes.
    """
    ends_a, ends_b = a.ends(ids_a), b.ends(ids_b)
    cut_a, cut_b = intersect(ends_a, ends_b)
    # Tokens of the other list from the one that a token begins in to the one that it ends in.
    first = np.searchsorted(ends_b, ends_a - a.sizes[ids_a], "right")
    last = np.searchsorted(ends_b, ends_a, "left")
    count = last - first + 1
    of = np.repeat(np.arange(len(ids_a)), count)
    with_b = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + first[of]

    # Ids in the order of their groups, each with the mark that follows it.
    text_a, text_b = a.marked[","][ids_a], b.marked[","][ids_b]
    text_a[cut_a], text_b[cut_b] = a.marked["|"][ids_a[cut_a]], b.marked[";"][ids_b[cut_b]]
    size_a, size_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
    line = np.empty(len(ids_a) + len(ids_b), object)
    line[np.arange(len(ids_a)) + np.repeat(cut_b + 1 - size_b, size_a)] = text_a
    line[np.arange(len(ids_b)) + np.repeat(cut_a + 1, size_b)] = text_b
    digest = hashlib.sha256("".join(line.tolist())[:-1].encode()).hexdigest()
    return len(cut_a), ids_a[of], ids_b[with_b], digest


_ALIGNED = pa.schema([
    ("row_id", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
    ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
])


def _align(path_a: str, path_b: str):
    """Align each text; ``pairs`` are its different pairs of linked ids, and ``times`` their links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level(path_a), piece_model(path_b)
        rows, held = [], 0

        def gathered() -> pa.RecordBatch:
            columns = zip(zip(*rows, strict=True), _ALIGNED, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in columns], schema=_ALIGNED)

        for batch in batches:
            for key, doc, text in zip(*(batch.column(c) for c in ("row_id", "doc_id", "text")), strict=True):
                text, found = text.as_py() or "", (0, 0, 0, 0, "", [], [])
                if text:
                    ids_a, ids_b, whole = a.encode(text), b.encode(text), f" {text}".encode()
                    if a.text(ids_a) == whole == b.text(ids_b):
                        groups, one, other, digest = align(a, b, ids_a, ids_b)
                        found = (len(ids_a), len(ids_b), groups, len(one), digest, *np.unique(one * _PIECE + other, return_counts=True))
                rows.append((key.as_py(), doc.as_py(), *found))
                held += len(text)
                if held >= _TEXT:
                    yield gathered()
                    rows, held = [], 0
        if rows:
            yield gathered()

    return run


def _sum_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links by pair of ids within the task."""
    pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
    new: list[tuple[np.ndarray, np.ndarray]] = []

    def summed() -> tuple[np.ndarray, np.ndarray]:
        all_pairs, all_times = (np.concatenate(c) for c in zip((pairs, times), *new, strict=True))
        found, of = np.unique(all_pairs, return_inverse=True)
        return found, np.bincount(of, all_times, len(found)).astype(np.int64)

    held = 0
    for batch in batches:
        new.append(tuple(batch.column(c).flatten().to_numpy() for c in ("pairs", "times")))
        held += len(new[-1][0])
        if held > max(1 << 20, len(pairs)):
            pairs, times = summed()
            new, held = [], 0
    pairs, times = summed()
    for at in range(0, len(pairs), 1 << 17):
        yield pa.RecordBatch.from_arrays([pa.array(pairs[at : at + (1 << 17)]), pa.array(times[at : at + (1 << 17)])], ["pair", "times"])


def _look_up(hot):
    """Sum up the counts of each text's frequent pairs, and keep the other pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = hot.value
        for batch in batches:
            lists = batch.column("pairs")
            bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            pairs, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            found = known[place] == pairs

            def by_row(values: np.ndarray) -> np.ndarray:
                upto = np.append(0, np.cumsum(values))[bounds]
                return upto[1:] - upto[:-1]

            sums = [pa.array(by_row(np.where(found, times * v[place], 0))) for v in (best, count)]
            upto = pa.array(np.append(0, np.cumsum(by_row(~found))).astype(np.int32))
            rest = [pa.ListArray.from_arrays(upto, pa.array(c[~found])) for c in (pairs, times)]
            yield pa.RecordBatch.from_arrays([batch.column("row_id"), *sums, *rest], ["row_id", "n_best", "count_sum", "pairs", "times"])

    return run


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) and of a sentencepiece model (B) in every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, repeated rows stay and count each.
    Returns per row ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups`` (runs of tokens
    between common ends), ``n_links`` (overlapping tokens), ``n_best`` (links whose pair of ids is the
    most frequent in the corpus for its B id, ties included), ``count_sum`` (the corpus-wide counts of
    all links' pairs, added up) and ``groups_sha256``, a digest of the groups.  A text that is null or
    empty, or that one of the tokenizers does not give back as it is, has zeros and an empty digest.
    """
    spark = docs.sparkSession
    rows = numbered(docs.select("doc_id", "text"))
    schema = "row_id bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, times array<bigint>"
    aligned = written(rows.select("row_id", "doc_id", "text").mapInArrow(_align(byte_vocabulary, piece_vocabulary), schema), "aligned")

    pairs = aligned.select("pairs", "times").mapInArrow(_sum_pairs, "pair bigint, times bigint")
    pairs = written(pairs.groupBy("pair").agg(F.sum("times").alias("count")), "pairs")
    of_b = F.col("pair") % _PIECE
    highest = pairs.groupBy(of_b.alias("b")).agg(F.max("count").alias("highest"))
    pairs = pairs.join(highest, of_b == F.col("b")).select("pair", "count", (F.col("count") == F.col("highest")).cast("bigint").alias("best"))
    pairs = written(pairs, "counts")

    links = pairs.agg(F.sum("count")).first()[0] or 0
    frequent = F.col("count") * _SHARE >= links
    hot = pairs.where(frequent).toArrow().sort_by("pair")
    # The first entry is no pair, so that there is always one to compare with.
    sent = spark.sparkContext.broadcast(tuple(np.append(-1, hot.column(c).to_numpy()) for c in ("pair", "count", "best")))
    looked_up = aligned.select("row_id", "pairs", "times").mapInArrow(
        _look_up(sent), "row_id bigint, n_best bigint, count_sum bigint, pairs array<bigint>, times array<bigint>"
    )
    looked_up = written(looked_up, "looked_up")
    rest = looked_up.select("row_id", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    rest = rest.select("row_id", F.col("link.pairs").alias("pair"), "link.times").join(pairs.where(~frequent), "pair")
    rest = rest.select("row_id", (F.col("times") * F.col("best")).alias("n_best"), (F.col("times") * F.col("count")).alias("count_sum"))
    sums = looked_up.select("row_id", "n_best", "count_sum").union(rest).groupBy("row_id").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return aligned.drop("pairs", "times").join(sums, "row_id").select(*columns)
