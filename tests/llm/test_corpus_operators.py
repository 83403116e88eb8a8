"""Corpus operators against brute-force versions on small rows made up for the tests."""

import os
import random
import re
import tracemalloc
import uuid
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlab.llm import decontamination, exact_dedup, licenses, near_duplicates, packing, passage_dedup, quality
from cohortlab.llm import repeats, suffix_dedup, token_counts, url_filter
from cohortlab.llm.tables import marked

ODD = [(None, None), (None, "a b"), (1, None), (2, ""), (3, " \n "), (4, "x" * 200), (4, "x" * 200), (5, "é" * 30), (6, "a " * 100)]
SCHEMA = "doc_id long, text string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    base = [" ".join(rng.choice("ab Cde f ghi é zz q".split()) for _ in range(120)) for _ in range(6)]
    made = []
    for k in range(7, 130):
        text = "".join(b[a : a + rng.randrange(60, 260)] + rng.choice(" \n") for b in rng.sample(base, 2) for a in [rng.randrange(90)])
        made.append((k, text))
        if k % 5 == 0:
            made.append((k + 1000, text.replace(" ", "  ", 3)))
    return ODD + made


@pytest.fixture(scope="module")
def docs(spark, rows):
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", kept string")  # a column named like a result
    return frame.repartition(3)


def removed(sequence, first, place, width):
    gone = [False] * len(sequence)
    for p in range(len(sequence) - width + 1):
        if first[sequence[p : p + width]] < place(p):
            gone[p : p + width] = [True] * width
    return gone


def without_repeated_strings(rows):
    first = {}
    for k, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - 49 if k is not None else 0):
            first[data[p : p + 50]] = min(k, first.get(data[p : p + 50], k))
    want = []
    for k, text in rows:
        data = (text or "").encode()
        gone = removed(data, first, lambda _, k=k: k, 50) if k is not None else [False] * len(data)
        runs = len(re.findall("1+", "".join("01"[g] for g in gone)))
        want.append((k, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return want


def test_repeated_strings(rows, docs):
    got = [(*r[:4], bytes(r[4])) for r in suffix_dedup.remove_repeated_strings(docs).collect()]
    assert in_order(got) == in_order(without_repeated_strings(rows))


def test_repeated_strings_with_an_anchor_in_several_surroundings(spark):
    rng, rows = random.Random(8), []
    made = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    for k in range(0, 195, 5):
        middle = made(30)
        x, y = (made(60) + middle + made(60) for _ in range(2))
        at = rng.randrange(40, 60)
        rows += [(k, x + y), (k + 1, made(9) + x), (k + 2, made(9) + x[at : at + 60] + made(9)), (k + 3, made(9) + y)]
    # a task holds the 39 first documents, and three others hold those that repeat them
    rows.sort(key=lambda r: (r[0] % 5 > 0, r[0]))
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), SCHEMA)
    got = [(*r[:4], bytes(r[4])) for r in suffix_dedup.remove_repeated_strings(docs).collect()]
    assert in_order(got) == in_order(without_repeated_strings(rows))


def test_a_common_passage_is_dealt_over_the_buckets():
    same, ids = np.full(4000, 7, np.uint64), np.arange(0, 64_000, 16)
    settled = next(repeats._shipped(same, ids, np.zeros(4000, np.int64), same, 16, False))
    sizes = [len(x) // 8 for x in settled["ids"].to_pylist()]
    assert sum(sizes) == 3999 and max(sizes) < 500


def test_repeated_passages(rows, docs):
    first = {}
    for k, text in rows:
        words = tuple(spaced_words(text))
        for p in range(len(words) - 19 if k is not None else 0):
            first[words[p : p + 20]] = min((k, p), first.get(words[p : p + 20], (k, p)))
    want = []
    for k, text in rows:
        words = tuple(spaced_words(text))
        gone = removed(words, first, lambda p, k=k: (k, p), 20) if k is not None else [False] * len(words)
        want.append((k, len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)))
    assert in_order(passage_dedup.remove_repeated_passages(docs).collect()) == in_order(want)


def linked_groups(rows):
    """Shingle sets by id and the least id that links reach from each, by comparing all pairs."""
    sets, parent = defaultdict(list), {}
    for k, text in rows:
        words = spaced_words(lowered(text))
        found = {tuple(words[p : p + 5]) for p in range(max(1, len(words) - 4))} if words else set()
        sets[k].append(found)
        parent[k] = k

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    known = [(k, s[0]) for k, s in sets.items() if k is not None]
    for n, (a, x) in enumerate(known):
        for b, y in known[:n]:
            if x and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return sets, {k: root(k) for k in parent if k is not None}


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 300])
def test_near_duplicates(rows, docs, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    sets, groups = linked_groups(rows)
    for r in near_duplicates.near_duplicates(docs).collect():
        assert r.component_id == groups.get(r.doc_id)
        assert r.kept == (r.doc_id == r.component_id)
        assert r.n_shingles in {len(s) for s in sets[r.doc_id]}


def test_near_duplicates_in_a_cluster_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1500)
    rng = random.Random(5)
    page = [f"w{k}" for k in range(300)]
    texts = []
    for family in range(8):  # families share most of a page but link only within, as each copy drifts from the last
        own = page[:210] + [f"f{family}x{k}" for k in range(90)]
        for copy in range(12):
            at = rng.randrange(295)
            own = [*own[:at], f"c{family}x{copy}", *own[at + 1 :]]
            texts.append(" ".join(own))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    _, groups = linked_groups(rows)
    assert 1 < len(set(groups.values())) < 40
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.doc_id: r.component_id for r in found} == groups


def test_only_rows_of_listed_ids_are_marked(spark):
    ids = spark.range(0, 20_000, 5).select(F.col("id").cast("int"))
    rows = spark.range(20_000).union(spark.sql("SELECT CAST(NULL AS bigint)"))
    found = {r["id"] for r in marked(rows, ids).where("marked").collect()}
    assert set(range(0, 20_000, 5)) <= found
    assert len(found) < 4_100
    assert marked(rows, ids).count() == 20_001


def test_distinct_content_drops_near_copies_with_an_id_only(spark, tmp_path):
    words = [f"w{k}" for k in range(4000)]  # made up for the test
    texts = [(k, " ".join(words[k * 40 : k * 40 + 40])) for k in range(90)]
    texts += [(100, texts[0][1] + " end"), (None, texts[1][1])]
    docs = spark.createDataFrame([(t, k) for k, t in texts], "text string, doc_id long")
    kept = corpus_pipeline.distinct_content(spark, docs, str(tmp_path))
    assert kept.columns == ["text", "doc_id"]
    assert {r["doc_id"] for r in kept.collect()} == {*range(90), None}


def test_benchmark_passages(spark, rows, docs):
    items = [(1, rows[20][1][:90]), (2, "Zz, Q"), (3, None), (3, rows[30][1][10:80]), (4, "nowhere at all")]
    windows = defaultdict(set)
    for k, text in items:
        words = tuple(plain_words(text))
        for p in range(max(1, len(words) - 9) if words else 0):
            windows[words[p : p + 10]].add(str(k))
    want = []
    for k, text in rows:
        words, hit, found = tuple(plain_words(text)), set(), set()
        for window, names in windows.items():
            for p in range(len(words) - len(window) + 1):
                if words[p : p + len(window)] == window:
                    hit |= set(range(p, p + len(window)))
                    found |= names
        want.append((k, len(words), len(hit), sorted(found)))
    found = decontamination.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    got = [(r.doc_id, r.n_words, r.n_hit, sorted({m.item_id for m in r.matches})) for r in found]
    assert in_order(got) == in_order(want)

    def longest(words, item):
        """Every run of equal words that cannot grow, if it holds a window."""
        for a in range(len(words)):
            for b in range(len(item)):
                if words[a] == item[b] and (a == 0 or b == 0 or words[a - 1] != item[b - 1]):
                    n = next((k for k, (x, y) in enumerate(zip(words[a:], item[b:])) if x != y), min(len(words) - a, len(item) - b))
                    if n >= min(10, len(item)):
                        yield b, a, n

    texts = [(k, text) for k, text in rows if k is not None and k < 60]
    want = [(k, str(i), *m) for k, text in texts for i, item in items for m in longest(plain_words(text), plain_words(item))]
    assert in_order((r.doc_id, *m) for r in found if r.doc_id is not None and r.doc_id < 60 for m in r.matches) == in_order(want)


def test_matches_of_items_that_touch_are_told_apart(spark):
    word = lambda a, b: " ".join(f"w{k}" for k in range(a, b))
    items = spark.createDataFrame([(1, word(0, 15)), (2, word(30, 50)), (None, "x y")], "item_id long, text string")
    docs = spark.createDataFrame([(7, f"a {word(2, 14)} {word(30, 45)} x Y"), (8, word(0, 9)), (9, None)], SCHEMA)
    found = {r.doc_id: (r.n_hit, [tuple(m) for m in r.matches]) for r in decontamination.find_benchmark_passages(docs, items).collect()}
    assert found == {7: (29, [("1", 2, 1, 12), ("2", 0, 13, 15), (None, 0, 28, 2)]), 8: (0, []), 9: (0, [])}
    assert decontamination.find_benchmark_passages(docs, items.limit(0)).where("n_hit = 0 and size(matches) = 0").count() == 3


def test_exact_copies_and_repeated_batches(spark, rows, docs, tmp_path):
    name = f"digests_{uuid.uuid4().hex}"
    found = exact_dedup.add_documents(docs, name, str(tmp_path / name), 4).drop("row").collect()
    groups = defaultdict(list)
    for k, text in rows:
        groups["".join(spaced_words(text))].append((-len(text or ""), k is None, k or 0, k))
    best = {k: min(g)[-1] for k, g in groups.items()}
    assert Counter(r.keep_id for r in found) == Counter(best["".join(spaced_words(t))] for _, t in rows)
    assert sum(r.kept for r in found) == len(groups)
    assert in_order(exact_dedup.add_documents(docs, name, str(tmp_path / name), 4).drop("row").collect()) == in_order(found)
    later = spark.createDataFrame([(9000, rows[12][1]), (9001, "something new")], SCHEMA)
    assert {r.doc_id: r.kept for r in exact_dedup.add_documents(later, name, buckets=4).collect()} == {9000: False, 9001: True}


def test_distinct_text_when_a_later_scan_is_split_anew(spark, tmp_path):
    texts = [(k, f"text {k % 40}") for k in range(120)]
    spark.createDataFrame(texts, SCHEMA).repartition(12).write.parquet(str(tmp_path / "documents"))
    docs, key = spark.read.parquet(str(tmp_path / "documents")), "spark.sql.files.maxPartitionBytes"
    before, parts = spark.conf.get(key), docs.rdd.getNumPartitions()
    found = corpus_pipeline.distinct_text(spark, docs, str(tmp_path))
    try:
        spark.conf.set(key, "4096")
        assert spark.read.parquet(str(tmp_path / "documents")).rdd.getNumPartitions() != parts
        assert in_order(found.collect()) == in_order(texts[:40])
    finally:
        spark.conf.set(key, before)


def test_pipeline(spark, tmp_path):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(12)]
    rows = [*enumerate(texts), (20, texts[3]), (21, texts[4] + " end"), (22, "leaked " + texts[11])]
    for name, made, schema in (
        ("documents", rows, SCHEMA),
        ("labels", [(0, 0)], "doc_id long, quality long"),  # without a good text all weigh the same and stay
        ("benchmark", [(1, texts[11][:200])], "item_id long, text string"),
    ):
        spark.createDataFrame(made, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(11))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_and_packing(spark, rows, name):
    from tokenizers import Tokenizer

    path = token_counts.tokenizer_path(name)
    texts = [t for _, t in rows] + ["x <|endoftext|> y", "don't  stop", "a\n b", "é　a", "日本 語", "Ab,c . d " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(3)
    ids = [x.ids for x in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()} == dict(enumerate(map(len, ids)))
    bins, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path).collect():
        bins[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32))
    for own in bins.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [a for a, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 2048
    for k, own in pieces.items():
        whole = np.array([*ids[k], 0], "<u4")
        assert sum(n for _, n, _ in own) == len(whole)
        assert all(zlib.crc32(whole[a : a + n]) == c for a, n, c in own)


def test_packing_plan_is_best_fit_decreasing():
    rng = random.Random(1)
    for _ in range(100):
        lengths, rooms = [rng.randint(1, 30) for _ in range(rng.randrange(1, 200))], []
        for n in sorted(lengths, reverse=True):
            fits = [(r, k) for k, r in enumerate(rooms) if r >= n]
            if fits:
                rooms[min(fits)[1]] -= n
            else:
                rooms.append(30 - n)
        plan = packing.packing_plan(Counter(lengths), 30)
        assert max(b + (last - first) // each for _, first, last, b, each, _ in plan) + 1 == len(rooms)


def test_licenses(spark):
    quoted = next(text for label, text in licenses.license_passages() if label == "bsd")
    texts = ["Under the MIT License, or GNU General Public License. mit license", f"Hello. {quoted.upper()} End", None, "apache", "mit"]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).orderBy("doc_id").collect()
    assert [(p.label, p.word) for p in found[0].phrases] == [("gpl", 5), ("mit", 2), ("mit", 9)]
    assert [(s.label, s.first_word, s.share) for s in found[1].spans] == [("bsd", 1, 1.0)]
    assert [r.n_words for r in found[2:]] == [0, 1, 1] and not any(r.phrases or r.spans for r in found[2:])


def test_every_license_paragraph_is_recognised_alone(spark):
    passages = licenses.license_passages()
    docs = spark.createDataFrame([(k, f"Before. {text} After.") for k, (_, text) in enumerate(passages)], SCHEMA)
    for r in licenses.find_licenses(docs).collect():
        assert (passages[r.doc_id][0], 1, 1.0) in {(s.label, s.first_word, s.share) for s in r.spans}


def test_license_matches_and_phrases_as_by_trying_every_run(spark, rows, docs):
    rng = random.Random(8)
    templates = [[rng.randrange(1, 5) for _ in range(size)] for size in (1, 5, 12, 30, 30)]
    automaton = licenses.Automaton(templates)
    runs = {tuple(t[a:b]) for t in templates for a in range(len(t)) for b in range(a + 1, len(t) + 1)}
    for _ in range(200):
        words = [rng.randrange(1, 6) for _ in range(40)]
        starts = [next(a for a in range(b + 1) if a == b or tuple(words[a:b]) in runs) for b in range(len(words) + 1)]
        ends = [b for b in range(1, len(words) + 1) if b == len(words) or starts[b + 1] > starts[b]]
        found = list(automaton.matches(words, 3))
        assert [(a, b) for a, b, _ in found] == [(starts[b], b) for b in ends if b - starts[b] >= 3]
        assert all(templates[k][end - (b - a) : end] == words[a:b] for a, b, places in found for k, end in places.items())

    phrases = {"zz q": "two", "é": "one", "ab cde ab": "three"}
    want = []
    for k, text in rows:
        words = plain_words(text)
        named = [(label, p) for phrase, label in phrases.items() for p in range(len(words)) if words[p : p + len(phrase.split())] == phrase.split()]
        want.append((k, len(words), sorted(named)))
    found = licenses.find_licenses(docs, phrases).collect()
    assert in_order((r.doc_id, r.n_words, sorted((p.label, p.word) for p in r.phrases)) for r in found) == in_order(want)


def test_quality_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    found = quality.resample(docs, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    assert all(r.kept == (r.quality == 1) for r in found)
    assert quality.resample(docs, labels, size=100).where("kept").count() == 100


def test_urls(spark):
    urls = ["https://A.example.org/es/1?q=a/b", "http://x.com/de/2#t", "http://x.com/fr/2", "no address", None, "s://example.org/en/12", "http://z.net/de/9"]
    urls += [f"http://h{k}.com/{'de' if k % 2 else 'fr'}/{k}" for k in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge(pages).collect()}
    assert len(found) == len(urls)
    assert [found[k].rule for k in range(7)] == ["example.org/es/", "com/de/", "com/fr/", None, None, "example.org/en/1", None]
    assert (found[0].host, found[0].path, found[4].host) == ("a.example.org", "/es/1", "")
    assert all(r.verdict in ("allow", "block") for r in found.values())


def test_urls_without_a_rule_are_judged_like_the_examples(spark):
    # made-up addresses: below .com rules decide by the first folder, below .net nothing does
    urls = [f"http://{host}{k}.{end}/{folder}/{k * 37}" for end in ("com", "net") for k in range(150) for host, folder in (("a", "fr"), ("b", "de"))]
    found = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    own = [r for r in found if r.rule is None]
    assert len(own) == 300
    assert sum((r.verdict == "block") == ("/de/" in r.url) for r in own) >= 285


def test_labels_of_urls_held_out(spark, sf001):
    """Trees fitted on half of the examples against always giving the more common verdict."""
    pages = spark.read.parquet(f"{sf001.replace('sf0.01', 'sf0.1')}/pages.parquet").select("url").distinct()
    known = {r.url: r.verdict for r in url_filter.judge(pages).where("rule is not null").collect()}
    hidden = {r.url for r in pages.where("pmod(xxhash64(url, 1), 2) = 0").collect()} & set(known)
    rule_of = url_filter.rule_of
    url_filter.rule_of = lambda rules: F.when(F.pmod(F.xxhash64("url", F.lit(1)), F.lit(2)) != 0, rule_of(rules))
    try:
        found = {r.url: r.verdict for r in url_filter.judge(pages).collect()}
    finally:
        url_filter.rule_of = rule_of
    right = sum(found[u] == known[u] for u in hidden) / len(hidden)
    allowed = sum(known[u] == "allow" for u in hidden) / len(hidden)
    assert right > max(allowed, 1 - allowed) + 0.1


def test_searching_texts_for_passages_takes_a_small_multiple_of_their_memory():
    made_up = " ".join(f"word{k % 5000}" for k in range(1500))
    items = pa.table({"item_id": ["a"], "text": [made_up[:2000]]})
    block = SimpleNamespace(value=decontamination.benchmark_block(items, 10))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(400)), "text": [made_up] * 400})
    tracemalloc.start()
    try:
        found = list(decontamination._checked([block], 1, [True, False])([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert all(min(part["n_hit"].to_pylist()) > 200 for part in found)
    assert peak < 15 * (4 << 20)
