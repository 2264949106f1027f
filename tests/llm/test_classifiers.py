"""Test the language and quality classifiers for held-out accuracy and label leakage."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardsignal.llm import jobs, language, quality
from cardsignal.llm.language import LanguageModel, TrainingConfig
from cardsignal.llm.quality import QualityModel

DOCS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def docs(spark, sample_data):
    return jobs.read_table(spark, sample_data, "documents")


@pytest.fixture(scope="module")
def labels(spark, sample_data):
    return jobs.read_table(spark, sample_data, "labels")


@pytest.fixture(scope="module")
def prose(docs, labels):
    """Return one long, high-quality text per language."""
    high_quality = docs.join(labels.where("quality = 1"), "doc_id").where(
        "n_chars BETWEEN 2000 AND 4000"
    )
    return dict(high_quality.orderBy("doc_id").select("lang", "text").collect())


def test_language_model_is_accurate_on_held_out_docs_without_label_leakage(docs):
    predictions = jobs.with_language(docs).toPandas().sort_values("doc_id")
    held_out = predictions[predictions.held_out]
    assert (
        held_out.lang == held_out.lang_pred
    ).mean() > 0.98 and held_out.accepted.mean() > 0.98

    mislabelled = docs.selectExpr(
        "doc_id", "text", "IF(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    )
    rerun = (
        jobs.with_language(mislabelled.repartition(3)).toPandas().sort_values("doc_id")
    )
    assert rerun.score.tolist() == predictions.score.tolist()


def test_language_model_handles_edge_case_texts(docs, prose, table):
    mostly_german = prose["en"] + f" {prose['de']}" * 200
    texts = [
        None,
        "",
        "12 + 3 😀",
        "Совсем другой язык",
        mostly_german,
        prose["fr"],
        prose["fr"],
    ]
    df = table(
        [(None, text, n) for n, text in enumerate(texts)],
        "score int, text string, n int",
    )
    predictions = LanguageModel.fit(docs).predict(df).orderBy("n").collect()
    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0)] * 3
    assert [row.accepted for row in predictions] == [False] * 4 + [True] * 3
    assert predictions[3].lang_pred in prose
    assert [row.lang_pred for row in predictions[4:]] == ["de", "fr", "fr"]
    assert predictions[5].score == predictions[6].score


def reference_buckets(text):
    """Yield the hash bucket of every subword, hashing one character at a time."""
    normalized = re.sub(
        " +", " ", "".join(c if c.isalpha() else " " for c in f" {text} ".lower())
    )
    for start in range(len(normalized)):
        hash_value = 0
        for char in normalized[start : start + 4]:
            hash_value = (hash_value ^ ord(char)) * 0x9E3779B1 % 2**32
            yield hash_value >> 14


def test_language_scores_match_reference_softmax_and_ties_pick_first_label(
    prose, documents
):
    rng = np.random.default_rng(0)
    texts = list(prose.values())
    embeddings = rng.normal(size=(1 << 18, 4))
    weights = rng.normal(size=(4, 3)) * 30
    predictions = LanguageModel([*"abc"], embeddings, weights, 0.5).predict(
        documents(texts)
    )
    for row in predictions.collect():
        exp_logits = np.exp(
            embeddings[list(reference_buckets(row.text))].mean(axis=0) @ weights
        )
        assert row.lang_pred == "abc"[exp_logits.argmax()]
        assert row.score == pytest.approx(exp_logits.max() / exp_logits.sum())
    tied = LanguageModel([*"ab"], embeddings, np.ones((4, 2)), 0.5).predict(
        documents(texts)
    )
    assert set(tied.select("lang_pred", "score", "accepted").collect()) == {
        ("a", 0.5, False)
    }


def test_packed_bag_preserves_subword_frequencies(prose):
    text = " ".join(prose.values()) * 20 + " zyxw"
    counts = Counter(reference_buckets(text))
    freqs = dict(zip(*language._unpack_bag(language._pack_bag(text))))
    assert freqs == pytest.approx(
        {bucket: n / counts.total() for bucket, n in counts.items()}
    )


def test_scores_are_calibrated_to_noisy_labels(docs):
    noisy_label_expr = "IF((lang = 'en') = (doc_id % 5 > 0), 'en', 'other') AS lang"
    noisy_docs = docs.selectExpr("doc_id", "text", noisy_label_expr)
    result = LanguageModel.fit(noisy_docs).predict(noisy_docs).toPandas()
    assert result.score.mean() == pytest.approx(
        (result.lang == result.lang_pred).mean(), abs=0.08
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], "und"),
        ([(1, "hi", None), (2, None, "en")], "und"),
        ([(None, "hi", "en")] * 6, "en"),
    ],
)
def test_language_model_handles_minimal_training_data(table, documents, rows, expected):
    model = LanguageModel.fit(table(rows, DOCS_SCHEMA), TrainingConfig(steps=10))
    assert model.predict(documents(["words"])).first().lang_pred == expected
    assert model.predict(documents([])).count() == 0


def test_quality_model_is_accurate_on_held_out_docs(spark, large_data):
    scores = jobs.quality_scores(spark, large_data).where("held_out")
    result = scores.join(
        jobs.read_table(spark, large_data, "labels"), "doc_id"
    ).toPandas()
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.3)).all()
    )
    assert (result.predicted == result.quality).groupby(
        result.quality
    ).mean().min() > 0.95


def test_held_out_quality_labels_do_not_affect_scores(docs, labels):
    flipped_labels = labels.selectExpr(
        "doc_id", "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    original_scores, flipped_scores = (
        dict(jobs.with_quality(docs, labels_df).select("doc_id", "score").collect())
        for labels_df in (labels, flipped_labels.repartition(3))
    )
    assert original_scores == flipped_scores


@pytest.mark.parametrize("neighbours", [15, 200])
def test_quality_scores_match_reference_weighted_knn(docs, labels, neighbours):
    model = QualityModel.fit(docs, labels, sample_size=200)
    assert 150 < len(model.labels) <= 200
    for row in model.predict(docs, neighbours).collect()[::20]:
        latent = quality.compute_term_weights(pa.array([row.text]))[0] @ model.basis
        cosines = model.examples @ latent / np.linalg.norm(latent)
        top_k = cosines >= np.sort(cosines)[-neighbours:][0] - 1e-9
        expected = np.average(
            model.labels[top_k], weights=(1.01 - cosines[top_k]) ** -2
        )
        assert row.score == pytest.approx(expected, abs=1e-6)


def test_knn_includes_all_neighbours_tied_at_rank_k():
    scores = quality.predict_knn(
        np.array([[0.9, 0.9, 0.1]]), np.array([0.0, 1.0, 1.0]), neighbours=1
    )
    assert scores == pytest.approx([0.5])


def test_quality_model_handles_edge_case_texts(docs, labels, prose, table):
    # The all-caps spam is synthetic test data.
    mostly_spam = (
        prose["en"]
        + " ".join(f"{word.upper()}!!" for word in prose["en"].split()) * 100
    )
    texts = [None, "", " \n", mostly_spam, prose["en"], prose["en"]]
    df = table(
        [(None, text, n) for n, text in enumerate(texts)],
        "score int, text string, n int",
    )
    result = QualityModel.fit(docs, labels).predict(df).orderBy("n").collect()
    assert [row.predicted for row in result] == [0, 0, 0, 0, 1, 1]
    assert [row.score for row in result[:3]] == [0] * 3 and result[4].score == result[
        5
    ].score


@pytest.mark.parametrize(
    ("marks", "expected"),
    [([], 0.5), ([(0, None), (None, 1), (1, 1)], 0.5), ([(0, 1)] * 3 + [(0, 0)], 0.75)],
)
def test_quality_model_handles_minimal_training_data(table, documents, marks, expected):
    docs = documents(["some words", None])
    model = QualityModel.fit(docs, table(marks, LABELS_SCHEMA))
    assert [row.score for row in model.predict(docs).orderBy("doc_id").collect()] == [
        expected,
        0,
    ]
    assert model.predict(documents([])).count() == 0
