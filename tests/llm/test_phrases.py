"""Collocations equal those found by counting every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from baize.llm.automaton import CountAutomaton, prefix_sums, union
from baize.llm.phrases import collocations

SCHEMA = "doc_id bigint, text string, lang string, word string"


def plain(rows, least: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for _, text, lang, _ in rows:
        found = counts.setdefault(lang or "und", Counter())
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {
            q[i : i + k] for q in candidates for k in range(2, len(q)) for i in range(len(q) - k + 1)
            if 100 * candidates[q] >= 100 * f[q[i : i + k]]
        }
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return out


def test_collocations_equal_counting_every_run(spark):
    random.seed(4)
    common = "the Of and river stone bank état über 東京 x".split()
    fixed = ["New York City", "as soon as possible", "in the bank of the river", "état of the art"]
    rows = [(1, None, "en", ""), (2, "", "en", ""), (3, " .,\n", None, ""), (None, "one", "xx", "")]
    for i in range(400):
        parts = [random.choice([random.choice(common), random.choice(fixed), "rare" + str(random.randrange(900))]) for _ in range(random.randrange(40))]
        text = "".join(p + random.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n"]) for p in parts)
        rows += [(i, text, random.choice(["en", "de", None, "und"]), "")] * random.choice([1, 1, 1, 3])
    rows.append((5, "the river " * 30_000, "en", ""))
    for least, top in [(5, 2000), (30, 7)]:
        got = [tuple(r) for r in collocations(spark.createDataFrame(rows, SCHEMA), least, top).collect()]
        assert set(got) == plain(rows, least, top)
        assert len(got) == len(set(got)) > 20 / (1 + (top < 10))
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_automata_keep_phrases_and_add_their_weights():
    random.seed(6)
    shards = [Counter(tuple(random.choices(range(-3, 4), k=random.randrange(1, 6))) for _ in range(500)) for _ in range(4)]
    automata = [CountAutomaton.build(sorted(s.items())) for s in shards]
    assert [list(a) for a in automata] == [sorted(s.items()) for s in shards]
    total = sum(shards, Counter())
    assert list(union(automata)) == sorted(total.items())
    sums = Counter()
    for phrase, n in total.items():
        for k in range(2, len(phrase) + 1):
            sums[phrase[:k]] += n
    assert prefix_sums(union(automata), 9) == sorted((p, n) for p, n in sums.items() if n >= 9)
    asked = CountAutomaton.build((p, 0) for p in sorted(random.sample(sorted(total), 50) + [(9, 9)]))
    assert dict(CountAutomaton.build(sorted(total.items())).compose(asked)) == {p: total[p] for p, _ in asked if p in total}
    ends = CountAutomaton.build(((i, 7, 8), 1) for i in range(100))
    assert len(ends.accepts) == 4, "phrases with equal ends share their states"
    assert list(union([])) == [] == list(CountAutomaton.build([]))
