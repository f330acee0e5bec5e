"""Near duplicates by SimHash fingerprints of 64 bits.

Fingerprints that differ in at most three bits are linked.  Cut into two halves, two such fingerprints
differ by at most one bit in one of them.  So each fingerprint is indexed under every half with every
single bit of it left open (its deletion variants), and linked fingerprints meet under one of these 64
signatures, where an equality join finds them and the true distance is checked.

Texts whose fingerprints are equal count as one from the start.  Where very many different ones meet
under a signature, the bits that it leaves open are halved in the same way again.  That finds the same
links in ever smaller groups: after three rounds no more than 2**11 fingerprints can share a signature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baize.llm.components import connected_components
from baize.llm.groups import starts_of
from baize.llm.scratch import written

BITS = 64
NEAR = 3
SEED = 42
# Fingerprints under one signature that are compared pair by pair.
_GROUP = 1 << 10
# Open bits that are few enough to compare all fingerprints that differ in them.
_OPEN = 11
# Hashes whose bits are counted at once.
_HASHES = 1 << 16


def fingerprint(text: str, n: int = 3) -> int:
    """The SimHash of a text's runs of ``n`` words, in lower case (A-Z) and with repeats.

    Words are separated by ASCII white space.  A text with fewer words is one run, one without words
    has the fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = ends[min(n, len(words)) - 1 :] - 1
    first = np.append(0, ends[: len(last) - 1])
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(first), _HASHES):
        spans = zip(first[at : at + _HASHES].tolist(), last[at : at + _HASHES].tolist(), strict=True)
        hashes = np.array([digest(line[a:b], SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(first)).tobytes(), "big")


def _fingerprints(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py() or "", n) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "print"])

    return run


def variants(fixed: int) -> np.ndarray:
    """Signatures as bit masks, given the bits that are ``fixed`` already.

    The open bits are halved; each mask fixes one half but for a single bit.  Fingerprints that differ
    in up to three open bits agree under one of the masks at least.
    """
    free = [1 << b for b in range(BITS) if not fixed >> b & 1]
    halves = free[: len(free) // 2], free[len(free) // 2 :]
    return np.array([fixed | sum(half) & ~open_bit for half in halves for open_bit in half], np.uint64)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint under each of its signatures."""
    masks: dict[int, np.ndarray] = {}
    for batch in batches:
        values, fixed = (batch.column(c).to_numpy().view(np.uint64) for c in ("print", "mask"))
        for one in np.unique(fixed):
            if int(one) not in masks:
                masks[int(one)] = variants(int(one))
            new, of = masks[int(one)], values[fixed == one]
            for at in range(0, len(of), 1 << 11):
                some = np.repeat(of[at : at + (1 << 11)], len(new))
                under = np.tile(new, len(some) // len(new))
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (under, some & under, some)], ["mask", "bits", "print"])


def linked_to(prints: np.ndarray) -> np.ndarray:
    """For each of some different fingerprints, the smallest that a chain of links leads to."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= NEAR
    lowest = np.arange(len(prints))
    while True:
        reached = np.where(near, lowest[None, :], len(prints)).min(axis=1)
        if (reached == lowest).all():
            return prints[lowest]
        lowest = reached


_LINKS = ["mask", "print", "linked"]


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each signature's group; rows come sorted by signature.

    A row with a mask is a fingerprint whose group is too large, for a further round.
    """
    held = [np.zeros(0, np.uint64) for _ in range(3)]
    crowded = None  # The signature of a group that was found too large before all of it was seen.

    def settle(mask: np.ndarray, bits: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Report on whole groups, and on the seen part of one that is too large."""
        nonlocal crowded
        begin = np.flatnonzero(starts_of(mask, bits)) if len(mask) else np.zeros(0, np.int64)
        out = []
        for at, n in zip(begin.tolist(), np.diff(begin, append=len(mask)).tolist(), strict=True):
            signature, group = (mask[at], bits[at]), prints[at : at + n]
            if signature == crowded or (n > _GROUP and np.bitwise_count(~mask[at]) > _OPEN):
                crowded = signature
                out.append((mask[at : at + n], group, group))
            elif n > 1:
                group = np.unique(group)
                low = linked_to(group)
                out.append([x[group != low] for x in (np.zeros_like(group), group, low)])
        if out:
            yield from pa.table([np.concatenate(c).view(np.int64) for c in zip(*out, strict=True)], names=_LINKS).to_batches(1 << 16)

    for batch in batches:
        held = [np.append(old, batch.column(c).to_numpy().view(np.uint64)) for old, c in zip(held, ("mask", "bits", "print"), strict=True)]
        if not len(held[0]):
            continue
        # The last group may go on in the next batch.
        last = int(np.flatnonzero(starts_of(*held[:2]))[-1])
        if len(held[0]) - last > _GROUP and np.bitwise_count(~held[0][last]) > _OPEN:
            last = len(held[0])
        yield from settle(*[c[:last] for c in held])
        held = [c[last:] for c in held]
    yield from settle(*held)


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links between different fingerprints (``print``) that join those at most three bits apart.

    Returns ``print`` and ``linked``: enough pairs to connect all that chains of links connect.
    """
    found = []
    left = prints.select("print", F.lit(0).cast("bigint").alias("mask"))
    while True:
        indexed = left.mapInArrow(_index, "mask bigint, bits bigint, print bigint")
        met = indexed.repartition("mask", "bits").sortWithinPartitions("mask", "bits")
        links = written(met.mapInArrow(_link, "mask bigint, print bigint, linked bigint"), "links")
        found.append(links.where("mask = 0").select("print", "linked"))
        left = links.where("mask <> 0").select("print", "mask")
        if left.isEmpty():
            break
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def near_duplicates(docs: DataFrame, n: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most three bits, directly or through others.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and repeated rows stay.  Returns
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits, see :func:`fingerprint`) and ``component_id``,
    the smallest ``doc_id`` of the group, its own if it is alone.  Null and empty texts have the
    fingerprint 0 and are grouped like others.  A row without a ``doc_id`` takes part, but names no group.
    """
    marked = written(docs.select("doc_id", "text").mapInArrow(_fingerprints(n), "doc_id bigint, print bigint"), "prints")
    first = written(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "first")
    tied = connected_components(near_fingerprints(first))
    tied = first.join(tied, F.col("print") == F.col("node"), "left").select("print", "first_id", F.coalesce("component", "print").alias("class"))
    tied = written(tied, "classes")
    lowest = tied.groupBy("class").agg(F.min("first_id").alias("component_id"))
    groups = written(tied.join(lowest, "class").select(F.col("print").alias("of"), "component_id"), "groups")
    # Both sides are exchanged, so that adaptive execution can split a fingerprint that many texts share.
    found = marked.join(groups, F.col("print") == F.col("of"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
