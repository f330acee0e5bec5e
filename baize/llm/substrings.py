"""Text that repeats across documents, found by sorting suffixes to a limited depth.

Every string of ``threshold`` bytes that also starts in a document with a smaller ``doc_id`` is
repeated.  A suffix array would find these strings as neighbours; only their first ``threshold``
bytes matter, so the sort stops there and proceeds by most significant digit:

1. The first digit of a string is its anchor, the smallest hash among the short runs of bytes in
   it.  Neighbouring strings mostly share an anchor, so one row stands for many strings.  Anchors
   that occur in one text only are done.
2. The stretches of text around the other anchors are gathered by anchor.  Equal stretches need no
   further sorting: all but the first document's are repeated.
3. The strings of stretches that differ are sorted eight bytes at a time.  A group that is still
   together at the threshold is a repeated string, and a string that is alone drops out early.

Each task sends on only the first document for what it has seen more than once, so that a passage
found in much of the corpus stays a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baize.llm.groups import group_pairs, smallest_by, starts_of
from baize.llm.scratch import numbered, written
from baize.llm.words import hash_windows, least_of, text_bytes

# Strings of one text whose anchors are found at once.
_STRETCH = 1 << 20
# Rows that a task gathers before it sends them on.
_GATHER = 1 << 20
# Bytes of stretches that a task gathers before it sends them on.
_GATHER_BYTES = 1 << 25


def anchors(data: np.ndarray, threshold: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of strings with one anchor: their anchors, first strings and last strings.

    A string is named by its first byte.  Long texts come in several parts.
    """
    width = max(1, 2 * threshold // 5)
    for at in range(0, max(0, len(data) - threshold + 1), _STRETCH):
        least = least_of(hash_windows(data[at : at + _STRETCH + threshold - 1], width), threshold - width + 1)
        first = np.flatnonzero(starts_of(least))
        yield least[first].view(np.int64), first + at, np.append(first[1:], len(least)) - 1 + at


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    data, bounds = text_bytes(batch.column("text"))
    for i in range(len(bounds) - 1):
        yield i, data[bounds[i] : bounds[i + 1]]


def _find_anchors(threshold: int):
    """Anchors of each text.  One that several texts of the task share is settled for them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        owners: list[np.ndarray] = []
        seen: set[int] = set()

        def gathered() -> Iterator[pa.RecordBatch]:
            if not found:
                return
            anchor, owner, lead = group_pairs(np.concatenate(found), np.concatenate(owners))
            several = smallest_by(anchor, -owner) != -lead
            for shared, rows in ((False, owner == lead), (True, several)):
                a, o = anchor[rows], owner[rows]
                for at in range(0, len(a), 1 << 17):
                    part = slice(at, at + (1 << 17))
                    yield pa.RecordBatch.from_arrays([pa.array(a[part]), pa.array(o[part]), pa.array(np.full(len(a[part]), shared))], ["anchor", "text_key", "shared"])
            found.clear()
            owners.clear()
            seen.clear()

        held = 0
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            for i, data in _texts(batch):
                if int(keys[i]) in seen:
                    continue
                seen.add(int(keys[i]))
                for anchor, _, _ in anchors(data, threshold):
                    found.append(np.unique(anchor))
                    owners.append(np.full(len(found[-1]), keys[i]))
                    held += len(found[-1])
                if held >= _GATHER:
                    yield from gathered()
                    held = 0
        yield from gathered()

    return run


def _share_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each text that other texts have too."""
    got = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches if len(b)]
    if not got:
        return
    anchor, owner, shared = (np.concatenate(c) for c in zip(*got, strict=True))
    open_anchor, open_owner, lead = group_pairs(anchor[~shared], owner[~shared])
    several = smallest_by(open_anchor, -open_owner) != -lead
    owner, anchor, _ = group_pairs(np.concatenate([owner[shared], open_owner[several]]), np.concatenate([anchor[shared], open_anchor[several]]))
    yield from pa.table({"text_key": owner, "anchor": anchor}).to_batches(1 << 17)


_STRETCHES = pa.schema([("anchor", pa.int64()), ("stretch", pa.binary()), ("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def _cut_stretches(threshold: int):
    """The text around each shared anchor.  A stretch that a smaller document of the task has too
    is settled, and goes on without its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, bytes, int, int, int]] = []
        held = 0

        def gathered() -> Iterator[pa.RecordBatch]:
            first: dict[bytes, int] = {}
            for _, stretch, doc, _, _ in rows:
                first[stretch] = min(doc, first.get(stretch, doc))
            for at in range(0, len(rows), 1 << 14):
                part = [(a, s if first[s] == d else None, d, b, e) for a, s, d, b, e in rows[at : at + (1 << 14)]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), _STRETCHES, strict=True)], schema=_STRETCHES)
            rows.clear()

        for batch in batches:
            docs, flags = batch.column("doc_id").to_pylist(), batch.column("anchors")
            for i, data in _texts(batch):
                shared = flags[i].values.to_numpy()
                whole = data.tobytes()
                for anchor, first, last in anchors(data, threshold):
                    for j in np.flatnonzero(np.isin(anchor, shared)):
                        start, end = int(first[j]), int(last[j]) + threshold
                        rows.append((int(anchor[j]), whole[start:end], docs[i], start, end))
                        held += end - start + 150
                if held >= _GATHER_BYTES:
                    yield from gathered()
                    held = 0
        yield from gathered()

    return run


def equal_strings(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Split groups of strings until those left together are equal in their first ``length`` bytes.

    Sorts by the most significant digit first, eight bytes to a digit.  Returns a group for each
    string, and -1 for one that equals no other.
    """
    out = np.full(len(starts), -1)
    active = np.arange(len(starts))
    for at in range(0, length, 8):
        width = min(8, length - at)
        digit = np.zeros(len(active), np.uint64)
        for i in range(width):
            digit = (digit << np.uint64(8)) | data[starts[active] + at + i]
        order = np.lexsort((digit, groups))
        active, groups, digit = active[order], groups[order], digit[order]
        new = starts_of(groups, digit)
        size = np.diff(np.flatnonzero(new), append=len(new))
        groups = np.cumsum(new) - 1
        together = size[groups] > 1 if len(groups) else groups > 0
        active, groups = active[together], groups[together]
    out[active] = groups
    return out


def _settle(threshold: int):
    """Repeated spans of each document, from the stretches of whole anchor groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        anchor, doc, start, end = (table.column(c).to_numpy() for c in ("anchor", "doc_id", "start", "end"))
        column = table.column("stretch").combine_chunks()
        unsettled = column.is_valid().to_numpy(zero_copy_only=False)
        spans = [(doc[~unsettled], start[~unsettled], end[~unsettled])]

        rows = np.flatnonzero(unsettled)
        coded = column.filter(pa.array(unsettled)).dictionary_encode()
        kind = coded.indices.to_numpy().astype(np.int64)
        first = smallest_by(kind, doc[rows])
        later = doc[rows] > first
        spans.append((doc[rows[later]], start[rows[later]], end[rows[later]]))

        # One row for each different stretch that meets another under its anchor.
        lead = rows[~later]
        kinds, one = np.unique(kind[~later], return_index=True)
        _, family, members = np.unique(anchor[lead[one]], return_inverse=True, return_counts=True)
        meets = members[family] > 1
        kinds, one, family = kinds[meets], one[meets], family[meets]
        data, bounds = text_bytes(coded.dictionary.take(pa.array(kinds)))
        count = np.diff(bounds) - threshold + 1
        of = np.repeat(np.arange(len(kinds)), count)
        offset = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
        group = equal_strings(data, bounds[of] + offset, family[of], threshold)
        together = np.flatnonzero(group >= 0)
        owner = doc[lead[one]][of[together]]
        repeated = together[smallest_by(group[together], owner) < owner]
        # The first document of a stretch may hold it more than once.
        place = np.full(len(coded.dictionary), -1)
        place[kinds] = np.arange(len(kinds))
        place, upto = place[kind[~later]], np.searchsorted(of[repeated], np.arange(len(kinds) + 1))
        partly = np.flatnonzero((place >= 0) & (upto[place] < upto[place + 1])) if len(kinds) else []
        for row, where in zip(lead[partly], place[partly], strict=True):
            at = offset[repeated[upto[where] : upto[where + 1]]] + start[row]
            cut = merged(np.stack([at, at + threshold], axis=1))
            spans.append((np.full(len(cut), doc[row]), cut[:, 0], cut[:, 1]))

        # A row for each stretch's span, so that their number does not depend on how tasks are cut.
        columns = [np.concatenate(c) for c in zip(*spans, strict=True)]
        yield from pa.table(columns, names=["doc_id", "start", "end"]).to_batches(1 << 16)

    return run


def merged(spans: np.ndarray) -> np.ndarray:
    """The union of (start, end) spans, as separate ascending ones; touching spans become one."""
    if not len(spans):
        return spans.reshape(0, 2).astype(np.int64)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1]))
    return np.stack([spans[new, 0], np.append(reach[new[1:] - 1], reach[-1])], axis=1).astype(np.int64)


def repeated_spans(docs: DataFrame, threshold: int = 50) -> DataFrame:
    """Find the bytes covered by a string of ``threshold`` bytes that starts in an earlier document.

    ``docs`` has ``doc_id`` (unique, not null) and ``text``.  Returns ``doc_id`` and ``spans`` for
    documents with repeated text; ``spans`` lists the start and end of each span in turn, as offsets
    into the UTF-8 text, and spans may overlap.  Matches never cross documents, repeats within one
    document do not count, and all matching is on the text as given.  Null, empty and short texts
    have no spans, and an empty table gives an empty one.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).where(F.octet_length("text") >= threshold)
    copies = texts.select("doc_id", "text_key", F.xxhash64(F.lit(1), "text").alias("check"), F.octet_length("text").cast("bigint").alias("size"))
    copies = written(copies, "copies")
    first = written(copies.groupBy("text_key", "check", "size").agg(F.min("doc_id").alias("first_id")), "first")

    found = texts.select("text_key", "text").mapInArrow(_find_anchors(threshold), "anchor bigint, text_key bigint, shared boolean")
    met = found.repartition(F.when(F.col("shared"), F.col("text_key")).otherwise(F.col("anchor")))
    flags = written(met.mapInArrow(_share_anchors, "text_key bigint, anchor bigint"), "anchors")
    flags = flags.groupBy("text_key").agg(F.collect_list("anchor").alias("anchors"))
    flags = flags.join(first, "text_key").select(F.col("first_id").alias("doc_id"), "anchors")

    around = texts.select("doc_id", "text").join(flags, "doc_id").mapInArrow(
        _cut_stretches(threshold), "anchor bigint, stretch binary, doc_id bigint, start bigint, end bigint"
    )
    met = around.repartition(F.when(F.col("stretch").isNull(), F.col("doc_id")).otherwise(F.col("anchor")))
    spans = written(met.mapInArrow(_settle(threshold), "doc_id bigint, start bigint, end bigint"), "spans")

    whole = copies.join(first, ["text_key", "check", "size"]).where("doc_id > first_id")
    whole = whole.select("doc_id", F.array(F.lit(0).cast("bigint"), "size").alias("spans"))
    return spans.groupBy("doc_id").agg(F.flatten(F.collect_list(F.array("start", "end"))).alias("spans")).union(whole)


def _within_characters(data: np.ndarray, start: int, end: int) -> tuple[int, int]:
    """Draw a span in so that it cuts no UTF-8 character."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def _remove(characters: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, count = [], []
            for (_, data), spans in zip(_texts(batch), batch.column("spans"), strict=True):
                cuts = merged(np.array(spans.as_py() or (), np.int64).reshape(-1, 2)).tolist()
                whole, at, parts = data.tobytes(), 0, []
                for start, end in cuts:
                    if characters:
                        start, end = _within_characters(data, start, end)
                    parts.append(whole[at:start])
                    at = end
                kept.append(b"".join([*parts, whole[at:]]))
                count.append(len(cuts))
            columns = [batch.column("doc_id"), batch.column("text"), pa.array(kept, pa.binary()), pa.array(count, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "kept", "n_spans"])

    return remove


def without_repeats(docs: DataFrame, threshold: int = 50, characters: bool = False) -> DataFrame:
    """Remove from every document the text that an earlier document has (see ``repeated_spans``).

    Rows of one ``doc_id`` are documents of their own, and those without one come last.
    Returns ``doc_id``, ``text`` as given, ``kept`` and ``n_spans``, the number of separate cuts.
    ``kept`` is binary, since a cut may fall within a character; with ``characters``, such a
    character stays and ``kept`` is valid UTF-8.
    """
    docs = numbered(docs.select("doc_id", "text"))
    spans = repeated_spans(docs.select(F.col("row_id").alias("doc_id"), "text"), threshold).withColumnRenamed("doc_id", "row_id")
    return docs.join(spans, "row_id", "left").mapInArrow(
        _remove(characters), "doc_id bigint, text string, kept binary, n_spans bigint"
    )
