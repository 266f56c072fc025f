"""Classifiers by accuracy on rows they have not seen."""

from zlib import crc32

import numpy as np
import pytest

from cairn.llm.quality import fit_quality, score_quality
from cairn.llm.toxicity import fit_toxicity, score_toxicity, without_toxic

# Made-up words; "grobnik" and "flummox" stand for insults.
WORDS = ["river", "stone", "and", "the", "of", "paper", "light", "green", "walk", "table", "seven", "cloud"]
ODD = [None, "", "  ", "\x00", "x" * 100_000, "the " * 50_000, "!!!", "日本語 é"]


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(4)
    docs, labels = [], []
    for k in range(900):
        words = [str(w) for w in rng.choice(WORDS, rng.integers(15, 80))]
        toxic, good = int(k % 6 == 0), int(k % 4 != 1)
        if toxic:
            for at in rng.integers(0, len(words), 3):
                words[at] = str(rng.choice(["grobnik", "flummox", "grobniks"]))
        text = " ".join(words) if good else "!! ".join(words).upper()
        docs.append((k, text))
        labels.append((k, good, toxic))
    docs += [(1000 + k, t) for k, t in enumerate(ODD)] + [(1000, None)]
    return (spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "5 AS label", "1 AS score"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("fit, score, column, folds, out", [
    (fit_toxicity, score_toxicity, 2, 5, 0), (fit_quality, score_quality, 1, 3, 1)])
def test_held_out_accuracy(tables, fit, score, column, folds, out):
    docs, labels = tables
    model = fit(docs, labels)
    rows = score(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    truth = {r[0]: r[column] for r in labels.collect()}
    held = [r for r in rows if r.doc_id in truth and crc32(str(r.doc_id).encode()) % folds == out]
    assert len(held) > 100
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.97
    assert score(docs.limit(0), model).count() == 0
    none = score(docs, fit(docs, labels.limit(0))).collect()
    assert len(none) == len(rows) and len({r.predicted for r in none}) == 1


def test_respelled_insults_and_dropping(spark, tables):
    docs, labels = tables
    model = fit_toxicity(docs, labels)
    clean = "the river and the green stone walk of paper"
    for spelling in ("grobnik", "Gr.ob.nik!", "g r o b n i k", "grobxnik", "fluummox"):
        assert model.score(f"{clean} {spelling} {clean} {spelling}") > 3 * model.score(f"{clean} cloudy {clean}")
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() < docs.count()
