"""Phrases whose words occur together more often than their parts would by chance.

Counting every run of up to five words would shuffle several times the corpus, though few runs are
frequent.  So the corpus is read three times, and what one reading finds frequent limits the next:

1. Words are counted.
2. Pairs of neighbouring frequent words are counted.
3. From each place where frequent pairs follow one another, the longest run of them (up to five words)
   is taken.  Each task sorts its runs and builds weighted automata from them, one for each range of
   first pairs.  The automata of a range are united, and the weights of all runs that begin with a
   phrase add up to its count.

Which words and pairs are frequent is passed on as a bitmap of fixed size.  A wrong hit only costs work.
The counts of a phrase's parts are looked up by composing an automaton of the parts asked for with the
counts of their range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baize.llm.automaton import CountAutomaton, prefix_sums, union
from baize.llm.groups import starts_of
from baize.llm.scratch import written
from baize.llm.words import hash_runs, hash_spans, mix, slices, word_spans

_LONGEST = 5
# Bits of the bitmaps of frequent words and pairs: 8 MB each.
_FILTER_BITS = 1 << 26
_BUCKET = 1 << 15  # Bits in one value of Spark's bitmap functions.
# Pairs or runs that a task gathers before it sends them on.
_GATHER = 1 << 20

# Marks that end a piece become line breaks, and tabs become spaces.
_MARKS = np.arange(256, dtype=np.uint8)
_MARKS[[*b".,;:!?\n\v\f\r"]] = 0x0A
_MARKS[0x09] = 0x20


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Parts of the corpus: their bytes, and each word's start, end, piece, row's language and hash.

    The hash of a word depends on its language.
    """
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        names = langs.dictionary.to_pylist()
        seeds = np.array([xxhash.xxh64_intdigest(name) for name in names], np.uint64)
        for first, end, data, bounds in slices(batch.column("text")):
            marked = _MARKS[data]
            begin, stop, row_start = word_spans(marked, bounds)
            if not len(begin):
                continue
            row = np.repeat(np.arange(end - first), np.diff(np.append(row_start[:-1], len(begin))))
            lang = langs.indices.to_numpy()[first:end][row]
            # Pieces are told apart by the rows and the marks before them.
            piece = np.cumsum(marked == 0x0A)[begin] + row
            yield data, begin, stop, piece, lang, names, mix(hash_spans(data, begin, stop, fold=True) ^ seeds[lang])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for data, begin, stop, _, lang, names, words in _words(batches):
        found, at, count = np.unique(words, return_index=True, return_counts=True)
        texts = [data[a:b].tobytes().lower().decode() for a, b in zip(begin[at].tolist(), stop[at].tolist(), strict=True)]
        columns = [pa.array([names[i] for i in lang[at]]), pa.array(texts), pa.array(found.view(np.int64)), pa.array(count)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "id", "count"])


class Bitmap:
    """A set of hashes in a fixed number of bits, which may take others for its own."""

    def __init__(self, ids: DataFrame):
        """``ids`` has one bigint column."""
        place = F.col(ids.columns[0]).bitwiseAND(F.lit(_FILTER_BITS - 1)) + 1
        buckets = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        self.bits = np.zeros((_FILTER_BITS // _BUCKET, _BUCKET // 8), np.uint8)
        for row in buckets.collect():
            self.bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
        self.bits = self.bits.reshape(-1)

    def has(self, ids: np.ndarray) -> np.ndarray:
        place = ids & np.uint64(_FILTER_BITS - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _pairs(words: np.ndarray, piece: np.ndarray, frequent: Bitmap) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and the next one, and whether both are frequent and in one piece."""
    good = frequent.has(words)
    return hash_runs(words, 2), good[:-1] & good[1:] & (piece[:-1] == piece[1:])


def _count_pairs(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def gathered() -> Iterator[pa.RecordBatch]:
            pairs, count = np.unique(np.concatenate(held), return_counts=True) if held else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            yield from pa.table({"pair": pairs.view(np.int64), "count": count}).to_batches(1 << 17)
            held.clear()

        for _, _, _, piece, _, _, words in _words(batches):
            pairs, good = _pairs(words, piece, sent.value)
            held.append(pairs[good])
            if sum(map(len, held)) >= 4 * _GATHER:
                yield from gathered()
        yield from gathered()

    return run


_AUTOMATON = pa.schema([
    ("range", pa.int32()), ("labels", pa.list_(pa.int64())), ("targets", pa.list_(pa.int32())), ("starts", pa.list_(pa.int32())),
    ("accepts", pa.list_(pa.bool_())), ("weights", pa.list_(pa.int64())),
])
_PARTS = _AUTOMATON.names[1:]
_SCHEMA = "range int, labels array<bigint>, targets array<int>, starts array<int>, accepts array<boolean>, weights array<bigint>"


def _as_batch(automata: list[tuple[int, CountAutomaton]]) -> pa.RecordBatch:
    columns = [[number for number, _ in automata], *([getattr(a, part) for _, a in automata] for part in _PARTS)]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _AUTOMATON, strict=True)], schema=_AUTOMATON)


def _automata(rows: pa.Table | pa.RecordBatch) -> list[CountAutomaton]:
    return [CountAutomaton(*parts) for parts in zip(*(rows.column(part).to_pylist() for part in _PARTS), strict=True)]


def range_of(pairs: np.ndarray, ranges: int) -> np.ndarray:
    """The range that phrases with these first pairs belong to."""
    return ((pairs >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)


def _count_runs(sent_words, sent_pairs, ranges: int):
    """Automata of the runs of frequent pairs in each task, by range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def gathered() -> Iterator[pa.RecordBatch]:
            rows = np.concatenate(held)
            held.clear()
            _, at, count = np.unique(hash_runs(rows.reshape(-1), _LONGEST)[::_LONGEST], return_index=True, return_counts=True)
            rows = rows[at]
            number = range_of(hash_runs(rows[:, :2].reshape(-1), 2)[::2], ranges)
            signed = rows.view(np.int64)
            order = np.lexsort((*signed.T[::-1], number))
            signed, number, count = signed[order], number[order], count[order]
            length = (signed != 0).sum(axis=1)
            begin = np.flatnonzero(starts_of(number))
            built = []
            for a, b in zip(begin.tolist(), [*begin[1:].tolist(), len(number)], strict=True):
                runs = [tuple(r[:n]) for r, n in zip(signed[a:b].tolist(), length[a:b].tolist(), strict=True)]
                built.append((int(number[a]), CountAutomaton.build(sorted(zip(runs, count[a:b].tolist(), strict=True)))))
                if len(built) == 256:
                    yield _as_batch(built)
                    built = []
            if built:
                yield _as_batch(built)

        for _, _, _, piece, _, _, words in _words(batches):
            pairs, good = _pairs(words, piece, sent_words.value)
            good = np.append(good & sent_pairs.value.has(pairs), np.zeros(_LONGEST, bool))
            rows, going = [words], good[: len(words)]
            padded = np.append(words, np.zeros(_LONGEST, np.uint64))
            for i in range(1, _LONGEST):
                rows.append(np.where(going, padded[i : i + len(words)], 0))
                going = going & good[i : i + len(words)]
            held.append(np.stack(rows, axis=1)[good[: len(words)]])
            if sum(map(len, held)) >= _GATHER:
                yield from gathered()
        if held:
            yield from gathered()

    return run


def _unite(least: int):
    """The phrases of a range that occur ``least`` times, from the automata of all tasks."""

    def run(rows: pa.Table) -> pa.Table:
        found = prefix_sums(union(_automata(rows)), least)
        return pa.Table.from_batches([_as_batch([(rows.column("range")[0].as_py(), CountAutomaton.build(found))] if found else [])], _AUTOMATON)

    return run


def _list_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for automaton in _automata(batch):
            found = list(automaton)
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.list_(pa.int64())), pa.array([n for _, n in found], pa.int64())], ["ids", "a"])


def _ask_for_parts(ranges: int):
    """The parts of each phrase that have two words or more, with their range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = {part for ids in batch.column("ids").to_pylist() for k in range(1, len(ids)) for part in (tuple(ids[:k]), tuple(ids[k:])) if len(part) > 1}
            if asked:
                parts = sorted(asked)
                first = np.array([p[:2] for p in parts], np.int64).view(np.uint64)
                number = range_of(hash_runs(first.reshape(-1), 2)[::2], ranges)
                yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(parts, pa.list_(pa.int64()))], ["range", "part"])

    return run


def _answer(counted: pa.Table, asked: pa.Table) -> pa.Table:
    parts = sorted({tuple(p) for p in asked.column("part").to_pylist()})
    wanted = CountAutomaton.build((p, 0) for p in parts)
    found = [answer for automaton in _automata(counted) for answer in automaton.compose(wanted)]
    return pa.table([pa.array([p for p, _ in found], pa.list_(pa.int64())), pa.array([n for _, n in found], pa.int64())], ["part", "count"])


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cut with the lowest score of each phrase, in exact numbers."""
    for batch in batches:
        left, right, score = [], [], []
        for a, n, lefts, rights in zip(*(batch.column(c).to_pylist() for c in ("a", "n", "lefts", "rights")), strict=True):
            lowest, k = min((1000 * a * n // (x * y), k) for k, (x, y) in enumerate(zip(lefts, rights, strict=True)))
            left.append(lefts[k])
            right.append(rights[k])
            score.append(lowest)
        more = [pa.array(c, pa.int64()) for c in (left, right, score)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("lang", "phrase", "a", "n")), *more], ["lang", "phrase", "a", "n", "l", "r", "score"])


def frequent_phrases(spark: SparkSession, texts: DataFrame, words: DataFrame, least: int, ranges: int) -> DataFrame:
    """Automata with the counts of all phrases of two to five words that occur ``least`` times."""
    sent_words = spark.sparkContext.broadcast(Bitmap(words.select("id")))
    pairs = texts.mapInArrow(_count_pairs(sent_words), "pair bigint, count bigint").groupBy("pair").agg(F.sum("count").alias("count"))
    sent_pairs = spark.sparkContext.broadcast(Bitmap(pairs.where(F.col("count") >= least).select("pair")))
    runs = texts.mapInArrow(_count_runs(sent_words, sent_pairs, ranges), _SCHEMA)
    return written(runs.groupBy("range").applyInArrow(_unite(least), _SCHEMA), "phrases")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than by chance.

    ``docs`` has ``lang`` and ``text``; other columns are ignored, and repeated rows count each.  A null
    language counts as ``und``; null and empty texts have no words.  Texts are lower-cased (A-Z) and cut
    into pieces at ``.,;:!?`` and line breaks, and pieces into words at spaces and tabs.

    A phrase has two to five words of one piece and occurs ``least`` times or more (``a``).  Cut in two,
    its parts occur ``l`` and ``r`` times among the ``n`` words of the language, and its score is
    ``1000 * a * n / (l * r)``, rounded down; the cut with the lowest score counts, then the first.  A
    phrase that only occurs within a longer one is left out.  Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text <> ''")
    counted = texts.mapInArrow(_count_words, "lang string, word string, id bigint, count bigint")
    counted = written(counted.groupBy("lang", "word").agg(F.sum("count").alias("count"), F.first("id").alias("id")), "words")
    total = counted.groupBy("lang").agg(F.sum("count").alias("n"))
    words = counted.where(F.col("count") >= least)

    automata = frequent_phrases(spark, texts, words, least, ranges)
    phrases = written(automata.mapInArrow(_list_phrases, "ids array<bigint>, a bigint"), "listed")
    # If a longer phrase is as frequent, so is one that is longer by a single word.
    inner = phrases.where("size(ids) > 2").select(
        F.explode(F.array(F.expr("slice(ids, 1, size(ids) - 1)"), F.expr("slice(ids, 2, size(ids) - 1)"))).alias("ids"), F.col("a").alias("longer")
    )
    inner = inner.groupBy("ids").agg(F.max("longer").alias("longer"))
    phrases = written(phrases.join(inner, "ids", "left").where("longer is null or longer < a").select("ids", "a"), "candidates")

    asked = phrases.select("ids").mapInArrow(_ask_for_parts(ranges), "range int, part array<bigint>").distinct()
    known = automata.groupBy("range").cogroup(asked.groupBy("range")).applyInArrow(_answer, "part array<bigint>, count bigint")
    known = written(known.union(words.select(F.array("id"), "count")), "parts")

    cuts = phrases.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.select("ids", "a", "k", F.expr("slice(ids, 1, k)").alias("first"), F.expr("slice(ids, k + 1, size(ids) - k)").alias("rest"))
    cuts = cuts.join(known.toDF("first", "l"), "first").join(known.toDF("rest", "r"), "rest")
    cuts = cuts.groupBy("ids", "a").agg(F.sort_array(F.collect_list(F.struct("k", "l", "r"))).alias("cuts"))
    named = phrases.select("ids", F.posexplode("ids").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
    named = named.groupBy("ids").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    scored = cuts.join(named, "ids").join(total, "lang").select(
        "lang", F.array_join("words.word", " ").alias("phrase"), "a", "n", F.col("cuts.l").alias("lefts"), F.col("cuts.r").alias("rights")
    )
    scored = scored.mapInArrow(_score, "lang string, phrase string, a bigint, n bigint, l bigint, r bigint, score bigint")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
