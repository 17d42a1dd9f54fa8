import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest

from sensorq.llm import jobs, neighbours, pivots, quality, warc
from sensorq.llm.tables import stored
from sensorq.llm.words import WordScores

VECTORS = "vec_id long, embedding array<float>, label int"


def vectors(spark, count=300):
    random_ = np.random.default_rng(2)
    base = random_.normal(size=(count // 4, 16))
    rows = [(i, (base[i % len(base)] + random_.normal(size=16) * 0.05).astype(np.float32).tolist(), i % 2) for i in range(count)]
    rows += [(count + i, rows[0][1], 0) for i in range(30)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows += [(1000 + 20 * i, v, 0) for i, v in enumerate(odd)] + [(2001, rows[0][1], None)]
    return rows, spark.createDataFrame(rows, VECTORS)


def usable(rows):
    return [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]


@pytest.mark.parametrize("options", [{}, {"recall": 1.0}])
def test_nearest_vectors_match_brute_force_on_a_small_table(spark, options):
    rows, df = vectors(spark)
    good = usable(rows)
    ids, matrix = np.array([r[0] for r in good]), np.array([r[1] for r in good])
    got = {}
    for r in neighbours.nearest(df, **options).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert sorted(got) == [i for i in sorted(ids.tolist()) if i % 20 == 0]
    hits = 0
    for query, found in got.items():
        scores = matrix @ matrix[ids == query][0]
        scores[ids == query] = -np.inf
        order = np.lexsort((ids, -scores))[:20]
        assert sorted(found) == list(range(1, 21))
        hits += len({v for v, _ in found.values()} & set(ids[order].tolist()))
    assert hits / len(got) / 20 > 0.95


@pytest.mark.parametrize("cell", [4096, 16])
def test_vector_links_match_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(pivots, "CELL_ROWS", cell)
    rows, df = vectors(spark)
    good = [r for r in usable(rows) if r[2] is not None]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    want = dict(zip([r[0] for r in good], (near.sum(axis=1) - 1).tolist(), strict=True))
    got = {r.vec_id: r for r in pivots.near_duplicates(df).collect()}
    assert len(got) == len(rows)
    assert all(got[i].n_links <= want.get(i, 0) for i in got)
    assert sum(r.n_links for r in got.values()) >= 0.9 * sum(want.values())
    assert {got[300 + i].component_id for i in range(30)} == {0} and got[2001].kept


def test_a_large_group_of_near_copies_keeps_its_links(spark):
    random_ = np.random.default_rng(3)
    rows = random_.normal(size=(45_000, 32))
    rows[::3] = rows[0] + random_.normal(size=(15_000, 32)) * 0.1
    table = pa.table({"vec_id": np.arange(len(rows)), "embedding": list(rows.astype(np.float32)), "label": np.zeros(len(rows), np.int32)})
    got = pivots.near_duplicates(spark.createDataFrame(table)).where("vec_id % 300 = 0").orderBy("vec_id").collect()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    want = (unit[::300] @ unit.T >= 0.98).sum(axis=1) - 1
    assert want.mean() > 5_000
    assert sum(r.n_links for r in got) >= 0.99 * want.sum()


@pytest.mark.parametrize("task_bytes", [1 << 20, 200])
def test_archives_return_every_page(spark, monkeypatch, task_bytes):
    monkeypatch.setattr(warc, "TASK_BYTES", task_bytes)
    big = "<p>é" + "x" * 1200
    pages = [(1, "http://a.example/x", big), (2, "http://b.a.example/y?z=1", big), (3, None, big), (4, "not a url [", None)]
    pages += [(5, "http://a.example/x", "small"), (6, "http://a.example/x", "small"), (6, "http://a.example/x", "small")]
    got = warc.archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    want = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        revisit = html == big and page_id != 3
        want.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 3 if revisit else None))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert (got.rdd.getNumPartitions() > 3) == (task_bytes == 200)


def test_reversed_hosts_and_a_lookup_of_one_page(spark, scratch_dir):
    assert warc.url_key("http://www.Example.com/a?b=c") == "com,example,www)/a?b=c"
    pages = spark.range(3000).selectExpr("id AS page_id", "concat('http://h', id % 7, '.example/', id) AS url", "repeat(id, 9) AS html")
    captures = stored(warc.write_archives(warc.record_types(pages), scratch_dir), "captures")
    index = warc.write_index(captures, f"{scratch_dir}/index", block_captures=50)
    wanted = spark.createDataFrame([(warc.url_key("http://h5.example/1041"), 1041), ("nothing", 1)], "key string, page_id long")
    found = warc.read_records(wanted, index, scratch_dir).collect()
    assert [(r.page_id, r.payload_bytes) for r in found] == [(1041, 36)]


@pytest.mark.parametrize("job, label, least", [("score_toxicity", "toxic", 0.93), ("score_quality", "quality", 0.97)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    root = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", label)
    scored = getattr(jobs, job)(spark, root).where("held_out").join(labels, "doc_id").collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert np.mean([r.predicted == r[label] for r in scored]) > least


def test_a_word_scores_alike_beside_any_other_words():
    weights = np.random.default_rng(3).normal(size=quality.BUCKETS).astype(np.float32)
    words = ["a", "é", "word", "longer-word", "x" * 40, "y" * 700, "", "word"]
    alone = [quality.word_evidence([word], weights)[0] for word in words]
    scores = WordScores(lambda new: quality.word_evidence(new, weights))
    assert scores.of(words) == pytest.approx(alone, abs=1e-5)
    documents = [words[:3], [], words[3:]]
    found = list(scores.of_each(documents))
    assert [own for own, _ in found] == documents
    assert np.concatenate([values for _, values in found]) == pytest.approx(alone, abs=1e-5)


def test_empty_vectors_and_pages(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert neighbours.nearest(empty).count() == 0 and pivots.near_duplicates(empty).count() == 0
    assert warc.archived_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
