"""Distances between sources against a plain version, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

from cohortlab.llm import divergence

KIND = "text string, lang string, source string, value string"  # a column named like a result


def plain_divergence(rows, top):
    count, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        count[lang, source].update(words)
        docs[lang].update(set(words))
        sources[lang].add(source)
    apart = lambda p, q: (p - q) ** 2 // q
    want = []
    for lang, names in sources.items():
        kept = [w for w, n in docs[lang].items() if n >= 3]
        words = {s: sum(count[lang, s][w] for w in kept) for s in names}
        share = {s: [1 + 10**9 * (count[lang, s][w] + 1) // (words[s] + len(kept)) for w in kept] for s in names}
        whole = [1 + 10**9 * (sum(count[lang, s][w] for s in names) + 1) // (sum(words.values()) + len(kept)) for w in kept]
        for s in names:
            pairs = [(sum(map(apart, share[s], share[t])), t) for t in names if t != s]
            terms = [(apart(p, q), w) for w, p, q in zip(kept, share[s], whole, strict=True) if count[lang, s][w] and p > q]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                want += [(lang, s, part, t, v, k) for k, (v, t) in enumerate(found, 1) if part == "pair" or k <= top]
    return sorted(want)


def test_distances(spark, monkeypatch):
    monkeypatch.setattr(divergence, "COMPARED", 50)
    rng = random.Random(6)
    words = ["a", "B", "b", "é", "É", "漢", "don't", "x1y"] + ["".join(rng.choice("abcd") for _ in range(3)) for _ in range(80)]
    rows = [(None, None, None), ("", "en", "quiet"), (None, "xx", "a"), ("one two", "xx", "b"), ("a a", None, "z")]
    for k in range(260):
        source = "hot" if k % 3 == 0 else f"s{k % 7}"
        rows.append((" ".join(words[int(rng.random() ** 2 * len(words))] for _ in range(30)), ["en", "de"][k % 11 == 0], source))
    rows += rows[-3:]
    docs = spark.createDataFrame([(*r, "x") for r in rows], KIND).repartition(3)
    assert sorted(map(tuple, divergence.source_divergence(docs, top=9).collect())) == plain_divergence(rows, 9)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], KIND)).count() == 0
