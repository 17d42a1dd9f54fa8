import random

import corpus_pipeline
from sensorq.llm import quality, toxicity
from sensorq.llm.words import labelled_sample

# All texts and credentials below are made up for these tests; "zorb" stands for an insult.
CLEAN = "the quick report shows steady growth of river towns since spring while farmers sold more grain".split()
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def texts(count, seed=1):
    """(doc_id, text, toxic): every third text holds insults."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        words = rng.choices(CLEAN, k=40)
        if i % 3 == 0:
            words[5] = words[20] = rng.choice(["zorb", "zorbling"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def tables(spark, rows, label):
    docs = spark.createDataFrame([(i, t, None, "ab"[i % 2], None) for i, t, _ in rows], DOCUMENTS)
    return docs, spark.createDataFrame([(i, l) for i, _, l in rows], f"doc_id long, {label} int")


def test_long_labelled_texts_take_part_in_training(spark):
    long = "start " + "filler words " * 10_000 + "rareword"
    docs, labels = tables(spark, [(1, long, 1), (2, "short", 0), (3, None, 0), (4, "", 0)], "toxic")
    sample = labelled_sample(docs, labels, "toxic", 10, str.split)
    assert [(words, counts.tolist(), label) for words, counts, label in sample] == [
        (["filler", "rareword", "start", "words"], [10_000, 1, 1, 10_000], 1),
        (["short"], [1], 0),
        ([], [], 0),
    ]


def test_classifiers_score_null_and_empty_texts_and_empty_tables(spark):
    rows = [*texts(300), (1000, None, 0), (1001, "", 1), (1002, " \n", 0), (1003, None, None)]
    for report, label in ((toxicity.toxicity_report, "toxic"), (quality.quality_report, "quality")):
        docs, labels = tables(spark, rows, label)
        got = {r.doc_id: r for r in report(docs, labels).collect()}
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
        assert got[1000].score == got[1001].score
        assert sum(got[i].predicted == label_ for i, _, label_ in rows[:300]) > 285
        assert report(docs.limit(0), labels).isEmpty()
        unlabelled = report(docs, labels.limit(0))
        assert unlabelled.count() == len(rows) and unlabelled.where("score IS NULL").isEmpty()


def test_pipeline_runs_all_stages_over_odd_texts(spark, tmp_path):
    rows = texts(300)
    clean = next(text for _, text, toxic in rows if not toxic)
    rows += [(1000, None, None), (1001, "", None), (1002, clean, None), (1003, clean, None), (1004, "our password = hunter2000 " + " ".join(CLEAN), None)]
    docs, labels = tables(spark, rows, "toxic")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, str(tmp_path))
        seen[name] = [r.asDict() for r in kept.collect()]
    ids = {name: {r["doc_id"] for r in found} for name, found in seen.items()}
    toxic = {i for i, _, label in rows if label}
    assert len(ids["toxicity"] & toxic) < 5 and len(ids["toxicity"]) > 195
    assert {1000, 1001} & ids["near duplicates"] and not {1002, 1003} <= ids["near duplicates"]
    assert ids["secrets"] == ids["near duplicates"]
    assert not any("hunter2000" in (r["text"] or "") for r in seen["secrets"])
    assert ids["source mix"] <= ids["secrets"] and ids["encoding"] == ids["source mix"]
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in final.collect()} == ids["encoding"]
