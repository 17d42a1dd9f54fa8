import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from sensorq.llm import collocations, contamination, ranking
from sensorq.llm.collocations import frequent_phrases
from sensorq.llm.ranking import SumGraph

# All texts below are made up for these tests.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts(seed, count=60, words=12, longest=60):
    """Texts of few different words, with odd characters, repeated, empty and null texts."""
    rng = random.Random(seed)
    vocabulary = ["Ab", "cd", "é", "x9", "Ünd", "the", "of", "a b", "q_r", "ß"][:words]
    ends = [" ", " ", " ", "  ", ", ", ". ", "\n", "\t", " - ", " "]
    texts = ["".join(rng.choice(vocabulary) + rng.choice(ends) for _ in range(rng.randint(0, longest))) for _ in range(count)]
    return [*texts, None, "", " ,. ", texts[0], texts[0], texts[1] * 40]


def documents(spark, texts, langs=None):
    rows = [(i, t, langs and langs[i % len(langs)], i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, rank int, found string")


def items(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "item_id long, text string, score int")


def plain_ranking(docs, queries, best=10):
    counts = [Counter(re.findall(TERM, lowered(t))) for t in docs]
    n_docs, n_terms = sum(bool(c) for c in counts), sum(sum(c.values()) for c in counts)
    holding = Counter(t for c in counts for t in c)
    out = {}
    for item, query in enumerate(queries):
        scored = []
        for doc, c in enumerate(counts):
            m = 100 - 75 + 75 * sum(c.values()) * n_docs // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in re.findall(TERM, lowered(query))
                if c[t]
            )
            if score > 0:
                scored.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scored)[:best], 1):
            out[item, rank] = (doc, -score)
    return out


@pytest.mark.parametrize("block", [1_000_000, 200])
def test_ranking_matches_plain_scores(spark, monkeypatch, block):
    monkeypatch.setattr(ranking, "ITEM_BYTES", block)
    monkeypatch.setattr(ranking, "DOCUMENTS", 7)
    texts = made_up_texts(1) + ["rare word", "rare rare"]
    queries = [*made_up_texts(2, count=25, longest=12)[:-1], "Rare, rare the", "nowhere"]
    got = ranking.ranked(documents(spark, texts), items(spark, queries))
    want = plain_ranking(texts, queries)
    found = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got.collect()}
    # Repeated items count once by id and text, and ids differ here.
    assert found == want


def test_ranking_of_empty_tables(spark):
    docs, queries = documents(spark, ["a b"]), items(spark, ["a"])
    assert ranking.ranked(docs.limit(0), queries).isEmpty()
    assert ranking.ranked(docs, queries.limit(0)).isEmpty()
    no_id = spark.createDataFrame([(None, "a b"), (7, "c c"), (8, "a"), (9, "d")], "doc_id long, text string")
    assert [r.doc_id for r in ranking.ranked(no_id, queries).collect()] == [8]


def test_shared_sets_are_added_once():
    shared = Counter("abcdefgh")
    graph = SumGraph([shared + Counter([str(i)]) for i in range(50)])
    sums = graph.size - len(graph.leaves)
    assert sums == 7 + 50


def plain_collocations(docs, langs, longest=4, least=30, best=2000):
    found, sizes = defaultdict(Counter), Counter()
    for text, lang in zip(docs, langs, strict=True):
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = set()
        for p, a in candidates.items():
            for n in range(2, len(p)):
                inside |= {q for i in range(len(p) - n + 1) if 100 * a >= 80 * f[q := p[i : i + n]]}
        rows = []
        for p in candidates.keys() - inside:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:best], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return out


@pytest.mark.parametrize(("block_words", "in_memory"), [(1_000_000, 1000), (300, 1000), (300, 30), (300, 0)])
def test_collocations_match_plain_counts(spark, monkeypatch, block_words, in_memory):
    monkeypatch.setattr(collocations, "MOST_IN_MEMORY", in_memory)
    texts = made_up_texts(3, count=150, words=9)
    langs = ["en", None, "und", "de", "en"]
    docs = documents(spark, texts, langs).repartition(5, "doc_id")
    of_each = [langs[i % len(langs)] for i in range(len(texts))]
    for best in (2000, 5):
        got = {tuple(r) for r in collocations.collocations(docs, least=8, best=best, block_words=block_words).collect()}
        want = plain_collocations(texts, of_each, least=8, best=best)
        assert got == want and len(got) >= 3 * 5


def test_collocations_without_frequent_phrases(spark):
    assert collocations.collocations(documents(spark, [None, "", "a b c"])).isEmpty()
    assert collocations.collocations(documents(spark, ["a"]).limit(0)).isEmpty()
    phrases, _ = frequent_phrases(documents(spark, ["a b a b"] * 15), longest=2)
    assert {tuple(r.words) for r in phrases[1].collect()} == {("a", "b")}


def plain_contamination(text, queries, window=10):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    hit, found = set(), set()
    for item, query in enumerate(queries):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(query))
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1 if own else 0):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("block", [2_000_000, 300])
def test_contamination_matches_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(contamination, "ITEM_BYTES", block)
    queries = [*made_up_texts(5, count=20, words=4, longest=25)[:-1], "x9, X9", "unseen words"]
    texts = made_up_texts(4, count=80, words=4) + ["Before. " + (queries[0] or "") + " after"]
    got = {r.doc_id: tuple(r)[1:] for r in contamination.contamination_report(documents(spark, texts), items(spark, queries)).collect()}
    assert got == {i: plain_contamination(text, queries) for i, text in enumerate(texts)}
    assert {contaminated for *_, contaminated in got.values()} == {True, False}


def test_passages_are_cut_out_of_texts(spark):
    item = "One two three four five six seven eight nine ten eleven."
    texts = [f"Kept é, {item.upper()} Kept too " + "and more " * 9, item, "one two", None, ""]
    docs = documents(spark, texts).withColumnRenamed("found", "passages")
    got = contamination.without_passages(docs, items(spark, [item, None]))
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == {0: "Kept é, . Kept too " + "and more " * 9, 2: "one two", 3: None, 4: ""}
    assert contamination.without_passages(docs, items(spark, [item]).limit(0)).count() == 5
