import os
import zlib

import numpy as np

from candlewick.llm import quality, queries


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r["doc_id"]: r["quality"] for r in queries.table(spark, folder, "labels").collect()}
    found = queries.quality_scores(spark, folder).collect()
    assert len(found) == queries.table(spark, folder, "documents").count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in found)
    held_out = [(r["predicted"], labels[r["doc_id"]]) for r in found if r["held_out"] and r["doc_id"] in labels]
    assert np.mean([p == y for p, y in held_out]) > 0.99
    assert np.mean([p for p, y in held_out if y == 1]) > 0.995  # good documents stay


def test_training_learns_a_planted_sign_and_ignores_odd_labels(spark, documents, prose):
    rows = [(i, prose(i, 40) + (" !!!" * 9 if i % 3 == 0 else "")) for i in range(300)] + [(900, None), (901, "")]
    labels = [(i, int(i % 3 != 0)) for i in range(300)] + [(5, None), (None, 1), (7, 5), (77_777, 0)]
    docs = documents(rows)
    model = quality.train_quality_model(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    scores = {r["doc_id"]: (r["score"], r["predicted"]) for r in quality.score_quality(docs, model).collect()}
    assert all(scores[i][1] == int(i % 3 != 0) for i in range(300))
    assert scores[900] == scores[901] and 0 < scores[900][0] < 1
    kept = quality.drop_low_quality(docs, model)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, p) in scores.items() if p}


def test_without_examples_or_documents(spark, documents):
    model = quality.train_quality_model(documents([(1, "x")]), spark.createDataFrame([], "doc_id long, quality int"))
    assert [r["score"] for r in quality.score_quality(documents([(1, "x"), (1, "x")]), model).collect()] == [0.5, 0.5]
    assert quality.score_quality(documents([]), model).count() == 0


def test_scores_equal_a_plain_dot_product():
    rng = np.random.default_rng(1)
    model = quality.QualityModel(rng.normal(size=quality.BUCKETS).astype(np.float32), 0.1)
    codes = quality.WordCodes()
    for text in ("", "one", "one one two!!", "a b " * 5000):
        found = quality.buckets(text, codes).tolist()
        assert len(found) == max(0, 2 * len(quality.WORDS(text)) - 1)
        dot = sum(float(model.weights[b]) for b in found) * quality.SCALE / max(len(found), 1) + 0.1
        assert abs(model.score(text, codes) - 1 / (1 + np.exp(-dot))) < 1e-5
