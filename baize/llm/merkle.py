"""Document fingerprints from a Merkle tree over sections, paragraphs and leaves.

A leaf is a run of a few words.  Where it ends depends on its last word alone, so that an edit changes
the leaves that it touches and no others.  A paragraph's digest covers its leaves' digests, a section's
its paragraphs' and the root all sections'.  Equal roots mean equal texts.  Where roots differ,
following the branches that differ leads to the edited paragraphs, and the share of leaves that two
trees have in common tells how alike the texts are.  Everything here is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A word with the white space and punctuation after it.
WORD = r"[^\s\p{P}]+[\s\p{P}]*|[\s\p{P}]+"
# One word in so many ends a leaf.
LEAF = 4
# Ranges of doc_id for each shuffle partition, so that uneven documents even out.
RANGES = 4


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def leaves(paragraph: Column) -> Column:
    """The digests of a paragraph's leaves: 32 hexadecimal digits each."""

    def cut(words: Column, ends: Column) -> Column:
        def digest(end: Column, i: Column) -> Column:
            start = F.coalesce(F.get(ends, i - 1), F.lit(0))
            return F.substring(F.sha2(F.array_join(F.slice(words, start + 1, end - start), ""), 256), 1, 32)

        return F.transform(ends, digest)

    def last(words: Column) -> Column:
        return F.filter(
            F.sequence(F.lit(1), F.size(words)),
            lambda i: (i == F.size(words)) | (F.pmod(F.xxhash64(F.get(words, i - 1)), F.lit(LEAF)) == 0),
        )

    return _bound(F.regexp_extract_all(paragraph, F.lit(WORD), F.lit(0)), lambda words: _bound(last(words), lambda ends: cut(words, ends)))


def tree(text: Column) -> Column:
    """The digests of the leaves of each section's paragraphs.

    A line break ends a paragraph, and a blank line ends a section; both belong to what they end.
    """

    def cut(part: Column, after: str) -> Column:
        return F.filter(F.split(part, f"(?<={after})"), lambda p: p != "")

    return F.transform(cut(F.coalesce(text, F.lit("")), r"\n\n"), lambda s: F.transform(cut(s, r"\n"), leaves))


def root(branches: Column) -> Column:
    """The digest of a whole tree."""

    def joined(digests: Column) -> Column:
        return F.sha2(F.array_join(digests, ""), 256)

    return joined(F.transform(branches, lambda section: joined(F.transform(section, joined))))


def edits(before: Column, after: Column) -> Column:
    """The section and paragraph numbers, from 0, of what ``after`` has and ``before`` has not.

    Equal branches are passed over, whether they have the same place from the front or from the end.
    With the trees swapped, it gives the places of what was removed.
    """

    def unlike(a: Column, b: Column) -> Column:
        def place(branch: Column, i: Column) -> Column:
            same = branch.eqNullSafe(F.get(a, i)) | branch.eqNullSafe(F.get(a, i + F.size(a) - F.size(b)))
            return F.when(~same, i)

        return F.array_compact(F.transform(b, place))

    def paragraphs(i: Column) -> Column:
        section = F.coalesce(F.get(before, i), F.array().cast("array<array<string>>"))
        return F.transform(unlike(section, F.get(after, i)), lambda j: F.struct(i.alias("section"), j.alias("paragraph")))

    return F.flatten(F.transform(unlike(before, after), paragraphs))


def likeness(a: Column, b: Column) -> Column:
    """The share of different leaves that two trees have in common, 0 to 1; two empty trees are alike."""
    one, other = (F.array_distinct(F.flatten(F.flatten(x))) for x in (a, b))
    return _bound(
        F.struct(F.size(F.array_intersect(one, other)).alias("shared"), (F.size(one) + F.size(other)).alias("both")),
        lambda n: F.when(n["both"] == 0, 1.0).otherwise(n["shared"] / (n["both"] - n["shared"])),
    )


def _range_of(key: Column, starts: list[int]) -> Column:
    """The position of the last of the ascending ``starts`` that is not above ``key``, or 0."""
    values = F.array(*[F.lit(s) for s in starts]).cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(starts).bit_length()))]).cast("array<int>")
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(values, at + step) <= key, at + step).otherwise(at))


def with_next(docs: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` of each document and of the next by ``doc_id``, the latter as ``next_<name>``.

    After the last document comes the first.  Ranges of ``doc_id`` are ordered each on their own;
    the document that begins a range is also sent to the end of the range before.
    """
    count = RANGES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / count) for i in range(count)])
    about = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, count))).first()[0] or []
    ranges = docs.groupBy(_range_of(F.col("doc_id"), sorted(set(about))).alias("range"))
    starts = sorted(r.start for r in ranges.agg(F.min("doc_id").alias("start")).collect())

    own = _range_of(F.col("doc_id"), starts)
    here = F.struct(F.col("own").alias("range"), F.lit(0).alias("after"))
    before = F.when(F.col("own") == 0, len(starts) - 1).otherwise(F.col("own") - 1)
    ahead = F.struct(before.alias("range"), F.lit(1).alias("after"))
    begins = F.get(F.array(*[F.lit(s) for s in starts]).cast("array<bigint>"), F.col("own")) == F.col("doc_id")
    placed = docs.withColumn("own", own).withColumn("place", F.explode(F.when(begins, F.array(here, ahead)).otherwise(F.array(here))))
    placed = placed.select(*docs.columns, "place.range", "place.after").repartition("range").withColumns(columns)
    order = Window.partitionBy("range").orderBy("after", "doc_id")
    return placed.withColumns({f"next_{name}": F.lead(name).over(order) for name in columns}).where("after = 0").drop("range", "after")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and show how fingerprints follow an edit.

    ``docs`` has ``doc_id`` (unique, not null) and ``text`` (null counts as empty).  The edit
    replaces the last quarter of a text by as much of the beginning of the next document's.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, the
    likeness of the text's tree to the edited one's and to the next document's, ``near_edited`` and
    ``near_next``, and ``edits``, the places of the edited text that are new (see :func:`edits`).
    A document alone is its own next; an empty table gives an empty one.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(texts, {"whole": F.col("text"), "tree": tree(F.col("text"))})
    size = F.length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring("next_whole", F.lit(1), quarter))
    pairs = pairs.withColumn("edited", edited).withColumn("edited_tree", tree(F.col("edited")))
    own, changed = F.col("tree"), F.col("edited_tree")
    return pairs.select(
        "doc_id",
        size.cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        root(own).alias("fingerprint"),
        root(changed).alias("edited_fingerprint"),
        likeness(own, changed).alias("near_edited"),
        likeness(own, F.col("next_tree")).alias("near_next"),
        edits(own, changed).alias("edits"),
    )
