"""Documents whose sets of word shingles are alike: an exact set-similarity join by PartEnum.

Two sets link when their Jaccard similarity is at least ``percent`` / 100.  Sets are put in bands
by size.  Within a band, linked sets differ in at most k shingles, so when the hashed domain of
shingles is cut into more than k parts, some part holds the same shingles in both.  Each set
therefore signs its parts, and linked sets share a signature.  Two refinements keep the join small:

* Only the k + 1 parts with the most shingles are signed.  Fewer than k + 1 of a set's parts can
  differ, and both sets rank an equal part alike, so one of the signed parts is still shared.
* Sets that share signatures, directly or through others, form a family.  The more texts there are,
  the more of them share some passage, and families grow together.  So their sets are first screened
  by sketches of a few bits a shingle, which tell sets that differ too much and never reject similar
  ones.  What is left falls into small families, compared exactly, block by block, with matrix products.

Both comparisons cover all pairs of a family, so no link between different texts is lost.  Copies are
collapsed first and follow the document that stands for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baize.llm.components import connected_components
from baize.llm.groups import group_pairs, starts_of
from baize.llm.scratch import written
from baize.llm.words import hash_runs, hash_words, mix, slices

# Parts per difference allowed: more parts leave more to choose from, fewer hold more shingles each.
SPREAD = 1.6
# Signatures that a task gathers before it sends them on, each shared one only once.
GATHER = 1 << 21
# The most shingles and sets, on average, in one block of a family; a comparison holds two blocks.
BLOCK = 1 << 19
BLOCK_SETS = 1000
# The same for sketches, which are far smaller, and how many of them are compared in one matrix product.
SKETCH_BLOCK = 1 << 22
SKETCH_SETS = 1 << 14
TILE = 1 << 10
# Shingles compared in one matrix product, and the most sets that share a shingle left out of it.
COLUMNS = 1 << 12
FEW = 32


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """The set of ``n``-word shingles as sorted hashes; a shorter text is one shingle as a whole."""
    return np.unique(hash_runs(words, min(n, len(words)))) if len(words) else words


def _documents(batch: pa.RecordBatch, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """The position of each document in the batch with its shingles."""
    for start, end, data, bounds in slices(batch.column("text")):
        words, first = hash_words(data, bounds)
        for i in range(end - start):
            yield start + i, shingles(words[first[i] : first[i + 1]], n)


def _set_key(hashes: np.ndarray) -> int:
    """A 64-bit name of a set, as a signed number."""
    total = np.array([mix(hashes).sum(dtype=np.uint64) if len(hashes) else 0], np.uint64)
    return int(mix(total + np.uint64(len(hashes))).view(np.int64)[0])


def sketch(hashes: np.ndarray) -> bytes:
    """Whether an odd number of a set's shingles falls on each of two to four places a shingle.

    A shingle that only one of two sets has changes one place, so the sketches of two sets differ in
    no more places than the sets do in shingles.
    """
    places = max(64, 1 << (2 * len(hashes)).bit_length())
    count = np.bincount((hashes & np.uint64(places - 1)).astype(np.int64), minlength=places)
    return np.packbits((count & 1).astype(np.uint8)).tobytes()


def _summarise(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            sketches = [b""] * len(batch)
            for i, hashes in _documents(batch, n):
                keys[i], sizes[i], sketches[i] = _set_key(hashes), len(hashes), sketch(hashes)
            columns = [batch.column("doc_id"), pa.array(sizes), pa.array(keys), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "sketch"])

    return run


class Bands:
    """Size bands for a similarity of ``percent`` / 100: similar sets lie in one band or in two
    neighbouring ones."""

    def __init__(self, percent: int, largest: int = 1 << 40):
        tops = [1]
        while tops[-1] < largest:
            tops.append((tops[-1] + 1) * 100 // percent)
        self.tops, self.percent = np.array(tops), percent

    def of(self, size: int) -> tuple[int, int]:
        band = int(np.searchsorted(self.tops, size))
        return band, band + 1

    def differences(self, band: int) -> int:
        """The most shingles by which two similar sets differ that are no larger than the band's top."""
        return 2 * int(self.tops[band]) * (100 - self.percent) // (100 + self.percent)


def signatures(hashes: np.ndarray, bands: Bands) -> np.ndarray:
    """Signatures of a set of sorted shingle hashes: similar but different sets share at least one."""
    signed = []
    for band in bands.of(len(hashes)):
        most = bands.differences(band)
        if not most:
            continue  # only equal sets are similar enough
        parts = np.uint64(int(SPREAD * most) + 4)
        part = ((hashes >> np.uint64(32)) * parts) >> np.uint64(32)
        start = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        size = np.diff(start, append=len(hashes))
        found = mix(np.add.reduceat(mix(hashes), start) + part[start] * np.uint64(2 * band + 1) + np.uint64(band))
        if len(found) > most:
            signed.append(found[np.lexsort((found, -size))[: most + 1]])
        else:
            # Too few parts hold anything: a similar set may differ in all of them, and is met here.
            signed.append(np.append(found, mix(np.array([band], np.uint64))))
    return np.concatenate(signed) if signed else hashes[:0]


def _pairs_as_rows(lead: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links found within a task, as two rows under a signature of their own."""
    pair = np.unique(np.stack([lead, other]), axis=1)
    own = mix(mix(pair[0].view(np.uint64)) + pair[1].view(np.uint64))
    return np.concatenate([own, own]), pair.reshape(-1)


def _sign(n: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = Bands(percent), set()
        signs: list[np.ndarray] = []
        nodes: list[np.ndarray] = []

        def gathered() -> Iterator[pa.RecordBatch]:
            if not signs:
                return
            sign, node, lead = group_pairs(np.concatenate(signs), np.concatenate(nodes))
            shared = node != lead
            more = _pairs_as_rows(lead[shared], node[shared])
            sign, node = np.concatenate([sign[~shared], more[0]]), np.concatenate([node[~shared], more[1]])
            for at in range(0, len(sign), 1 << 17):
                yield pa.RecordBatch.from_arrays([pa.array(sign[at : at + (1 << 17)].view(np.int64)), pa.array(node[at : at + (1 << 17)])], ["sign", "node"])
            signs.clear()
            nodes.clear()
            seen.clear()

        held = 0
        for batch in batches:
            for _, hashes in _documents(batch, n):
                key = _set_key(hashes)
                if not len(hashes) or key in seen:
                    continue
                seen.add(key)
                signs.append(signatures(hashes, bands))
                nodes.append(np.full(len(signs[-1]), key, np.int64))
                held += len(signs[-1])
                if held >= GATHER:
                    yield from gathered()
                    held = 0
        yield from gathered()

    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie the sets that share a signature to the first of them."""
    got = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if len(b)]
    if not got:
        return
    _, nodes, lead = group_pairs(np.concatenate([x[0] for x in got]), np.concatenate([x[1] for x in got]))
    pair = np.unique(np.stack([lead, nodes])[:, nodes != lead], axis=1)
    yield pa.RecordBatch.from_arrays([pa.array(pair[0]), pa.array(pair[1])], ["a", "b"])


def _reached(linked: np.ndarray) -> np.ndarray:
    """For the rows and then the columns of a table of links, the first one that each reaches."""
    rows, count = len(linked), sum(linked.shape)
    root = np.arange(count)
    while True:
        over = np.where(linked, root[rows:], count).min(axis=1, initial=count)
        down = np.where(linked, root[:rows, None], count).min(axis=0, initial=count)
        marks = np.minimum(root, np.concatenate([over, down]))
        marks = marks[marks]
        if (marks == root).all():
            return root
        root = marks


def _screen(percent: int):
    """Ties between the sets of a block pair whose sketches do not tell them apart."""

    def run(group: pa.Table) -> pa.Table:
        nodes, sizes, own = (group.column(c).to_numpy() for c in ("node", "n_shingles", "own"))
        sketches = [np.frombuffer(x.as_py(), np.uint8) for x in group.column("sketch")]
        places = 8 * min(map(len, sketches))
        i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()

        def tiles(block: int) -> list[np.ndarray]:
            held = np.flatnonzero(own == block)
            return [held[at : at + TILE] for at in range(0, len(held), TILE)]

        def signs(tile: np.ndarray) -> np.ndarray:
            # A longer sketch folds into a shorter one.
            odd = [np.bitwise_xor.reduce(np.unpackbits(sketches[k]).reshape(-1, places)) for k in tile]
            return 1 - 2 * np.stack(odd).astype(np.float32)

        a, b = [nodes[:0]], [nodes[:0]]
        for x, left in enumerate(tiles(i)):
            signed = signs(left)
            for right in tiles(j)[x if i == j else 0 :]:
                apart = (places - signed @ signs(right).T) / 2
                near = (100 + percent) * apart <= (100 - percent) * (sizes[left][:, None] + sizes[right])
                near &= left[:, None] != right
                rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
                if len(rows):
                    found = np.concatenate([nodes[left[rows]], nodes[right[columns]]])
                    a.append(found[_reached(near[np.ix_(rows, columns)])])
                    b.append(found)
        pair = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1)
        pair = pair[:, pair[0] != pair[1]]
        return pa.table({"a": pair[0], "b": pair[1]})

    return run


def _load(n: int):
    """The shingles of each document, as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [b""] * len(batch)
            for i, hashes in _documents(batch, n):
                sets[i] = hashes.tobytes()
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("family"), batch.column("blocks"), pa.array(sets, pa.binary())], ["node", "family", "blocks", "shingles"])

    return run


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two different sets share.

    Members that few sets hold are counted pair by pair, the others by matrix products.
    """
    count = len(sets)
    joined = np.concatenate(sets)
    owner = np.repeat(np.arange(count), [len(s) for s in sets])
    order = np.argsort(joined, kind="stable")
    joined, owner = joined[order], owner[order]
    first = starts_of(joined)
    held = np.diff(np.flatnonzero(first), append=len(joined))
    which = np.cumsum(first) - 1

    total = np.zeros(count * count, np.float32)
    few = (held[which] > 1) & (held[which] <= FEW)
    member, holder = which[few], owner[few]
    for apart in range(1, min(FEW, int(held.max(initial=0)))):
        both = member[apart:] == member[:-apart]
        if not both.any():
            break
        pair, times = np.unique(holder[:-apart][both] * count + holder[apart:][both], return_counts=True)
        total[pair] += times
    total = total.reshape(count, count)
    total += total.T.copy()

    often = held > FEW
    column, owner = (np.cumsum(often) - 1)[which[often[which]]], owner[often[which]]
    upto = np.searchsorted(column, np.arange(0, int(often.sum()) + COLUMNS, COLUMNS))
    for i, (a, b) in enumerate(zip(upto, upto[1:], strict=False)):
        if a == b:
            continue
        table = np.zeros((count, COLUMNS), np.float32)
        table[owner[a:b], column[a:b] - i * COLUMNS] = 1
        total += table @ table.T
    return total


def _compare(percent: int):
    """Links within a block pair of a family, as ties of each set to the first that it reaches."""

    def run(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in group.column("shingles")]
        sizes = np.array([len(s) for s in sets], np.float64)
        common = _common(sets).astype(np.float64)
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        np.fill_diagonal(linked, True)
        root = np.arange(len(nodes))
        while True:  # every set takes the smallest mark among those that it links with
            marks = np.array([root[row].min() for row in linked])
            marks = marks[marks]
            if (marks == root).all():
                break
            root = marks
        tied = root != np.arange(len(nodes))
        return pa.table({"a": nodes[root[tied]], "b": nodes[tied]})

    return run


def _dealt(families: DataFrame, kinds: DataFrame, percent: int, shingles: int, count: int) -> DataFrame:
    """The sets of each family by size band, with the number of blocks that they are dealt into.

    A block has about ``shingles`` shingles or ``count`` sets at most.
    """
    lead = families.select("component").distinct().select(F.col("component").alias("node"), "component")
    members = families.union(lead).join(kinds, F.col("node") == F.col("set_key"))
    members = written(members.select("node", F.col("component").alias("family"), F.col("first_id").alias("doc_id"), "n_shingles"), "members")
    # Similar sets lie in one size band or in neighbouring ones, so each band of a family is compared
    # with the sets of the band below it.
    tops = [top for top in Bands(percent).tops.tolist() if top < 1 << 31]
    band = F.size(F.filter(F.lit(tops).cast("array<bigint>"), lambda top: top < F.col("n_shingles")))
    members = members.withColumn("band", F.explode(F.array(band, band + 1)))
    members = members.withColumn("family", F.xxhash64("family", "band"))
    blocks = members.groupBy("family").agg(F.ceil(F.greatest(F.sum("n_shingles") / shingles, F.count("*") / count)).alias("blocks"))
    return written(members.join(blocks, "family").select("doc_id", "node", "n_shingles", "family", "blocks"), "members")


def _block_pairs(members: DataFrame) -> DataFrame:
    """Each set once for every block of its family, under the pair (i, j) of that block and its own."""
    return (
        members.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .withColumn("i", F.least("own", "other"))
        .withColumn("j", F.greatest("own", "other"))
    )


def similar_sets(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``n``-word shingles have a Jaccard similarity of ``percent`` %.

    ``docs`` has ``doc_id`` (unique, not null) and ``text``; other columns are ignored.  A-Z are
    lower-cased and words end at ASCII white space.  Returns one row per document: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that its links reach.  A text of
    fewer than ``n`` words is one shingle; a null or wordless text has none and links with nothing,
    not even with its like.  An empty table gives an empty one.
    """
    docs = docs.select("doc_id", "text")
    sets = written(docs.mapInArrow(_summarise(n), "doc_id bigint, n_shingles bigint, set_key bigint, sketch binary"), "sets")
    kinds = sets.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    kinds = written(kinds, "kinds")

    signed = docs.mapInArrow(_sign(n, percent), "sign bigint, node bigint")
    candidates = signed.repartition("sign").mapInArrow(_meet, "a bigint, b bigint")
    members = _dealt(connected_components(candidates), kinds, percent, SKETCH_BLOCK, SKETCH_SETS)
    sketched = members.join(sets.select("doc_id", "sketch"), "doc_id").select("node", "n_shingles", "sketch", "family", "blocks")
    near = _block_pairs(sketched).groupBy("family", "i", "j").applyInArrow(_screen(percent), "a bigint, b bigint")

    # The filter is always true.  It tells the optimizer that few documents match, so that a Bloom
    # filter of them keeps the other texts out of the shuffle.
    members = _dealt(connected_components(near), kinds, percent, BLOCK, BLOCK_SETS)
    loaded = docs.join(members.where("blocks > 0"), "doc_id").select("node", "family", "blocks", "text")
    pairs = _block_pairs(loaded.mapInArrow(_load(n), "node bigint, family bigint, blocks bigint, shingles binary"))
    pairs = pairs.select("node", "shingles", "family", "i", "j")
    links = pairs.groupBy("family", "i", "j").applyInArrow(_compare(percent), "a bigint, b bigint")
    # Components are named by set; a document's is the smallest doc_id among the sets in it.
    reached = connected_components(links)
    grouped = kinds.join(reached, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "n_shingles", "first_id", F.coalesce("component", "set_key").alias("component")
    )
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = written(grouped.join(named, "component").select("set_key", "n_shingles", "component_id"), "named")
    return sets.drop("sketch").join(named, ["set_key", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
