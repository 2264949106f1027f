"""Text quality scoring with k-nearest neighbours in a latent semantic space.

Each text is a bag of hashed terms from three feature groups: words, word shapes and repetition
flags. A truncated SVD fitted on the labelled texts reduces these features to a few dimensions.
The labelled vectors are broadcast, and each document is compared with all of them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from cardsignal.llm.batches import (
    iter_chunks,
    hash_strings,
    hash_ngrams,
    pack_rows,
    split_words,
    unpack_rows,
)
from cardsignal.llm.sampling import collect_sample, downsample

NUM_WORD_TERMS = 768
NUM_SHAPE_TERMS = 252

# Combinations of two flags: the word equals the previous word, and it ends a repeated trigram.
NUM_REPETITION_TERMS = 4
NUM_TERMS = NUM_WORD_TERMS + NUM_SHAPE_TERMS + NUM_REPETITION_TERMS

# Word shapes collapse each run of uppercase letters, other letters or digits to one character.
SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "9"),
)

# Documents scored at a time, which bounds the size of the in-memory similarity matrix.
DOCUMENT_BATCH_SIZE = 64

# Similarities this close count as tied, since rounding in matrix products varies with position.
TIE_TOLERANCE = 1e-9


@dataclass
class QualityModel:
    """A k-nearest neighbours model of text quality.

    ``basis`` projects term weights into the latent space; ``examples`` are unit vectors in it.
    """

    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        sample_size: int = 6000,
        dimensions: int = 32,
    ) -> "QualityModel":
        """Fit on at most ``sample_size`` documents whose ``quality`` in ``labels_df`` is 0 or 1.

        The model stores the whole sample, so ``sample_size`` bounds the broadcast. Other label
        values, labels without a document, and texts without words are ignored. Multiple labels for
        one document are averaged.
        """
        labels_by_doc = labels_df.filter(col("quality").isin(0, 1)).groupBy("doc_id")
        mean_labels_df = labels_by_doc.agg(avg("quality").alias("quality")).join(
            docs_df.select("doc_id"), "doc_id", "left_semi"
        )
        sampled_labels_df = (
            downsample(mean_labels_df, "doc_id", sample_size)
            .orderBy("lot")
            .limit(sample_size)
        )

        def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                features = compute_term_weights(chunk["text"]).astype(np.float16)
                featurized = chunk.drop_columns("text").append_column(
                    "terms", pack_rows(features)
                )
                yield featurized.filter(features.any(axis=1))

        sample = collect_sample(
            docs_df.select("doc_id", "text")
            .join(broadcast(sampled_labels_df), "doc_id")
            .select("lot", "quality", "text")
            .mapInArrow(featurize, "lot double, quality double, terms binary"),
            sample_size,
        )
        if not len(sample):
            return cls(np.zeros((NUM_TERMS, 1)), np.zeros((0, 1)), np.zeros(0))
        features = unpack_rows(sample["terms"].combine_chunks(), np.float16).astype(
            np.float32
        )
        # The right singular vectors are the eigenvectors of this small Gram matrix, which are
        # returned in ascending order of eigenvalue.
        basis = np.linalg.eigh(features.T @ features)[1][
            :, -min(dimensions, len(features)) :
        ]
        examples = _l2_normalize((features @ basis).astype(float))
        return cls(basis.astype(float), examples, sample["quality"].to_numpy())

    def predict(
        self, docs_df: DataFrame, neighbours: int = 15, threshold: float = 0.3
    ) -> DataFrame:
        """Add a ``score`` from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold``.

        The score is the mean label of the nearest examples, including ties at the cutoff, weighted
        by inverse squared cosine distance. It depends only on the full ``text``, so identical texts
        get identical scores. Null texts and texts without words score 0; a model without examples
        scores all others 0.5. Existing columns with these names are overwritten. Empty input
        produces empty output.
        """
        broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
            (self.basis, self.examples, self.labels)
        )

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            basis, examples, labels = broadcast_model.value
            scores = [np.zeros(0)]
            for chunk in iter_chunks([pa.record_batch({"text": texts})]):
                features = compute_term_weights(chunk["text"])
                for start in range(0, len(features), DOCUMENT_BATCH_SIZE):
                    batch = features[start : start + DOCUMENT_BATCH_SIZE]
                    knn_scores = predict_knn(
                        _l2_normalize(batch @ basis) @ examples.T, labels, neighbours
                    )
                    scores.append(np.where(batch.any(axis=1), knn_scores, 0.0))
            return pa.array(np.concatenate(scores).round(6))

        score = score_texts("text")
        return docs_df.withColumns(
            {"score": score, "predicted": (score >= threshold).cast("int")}
        )


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return each text's square-rooted term frequencies, giving each feature group unit L2 norm."""
    words, word_counts = split_words(texts)
    word_ids = words.indices.to_numpy()
    text_indices = np.repeat(np.arange(len(texts)), word_counts)
    shapes = words.dictionary
    for pattern, symbol in SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)

    def count_terms(terms: np.ndarray, num_terms: int) -> np.ndarray:
        return np.bincount(
            text_indices * num_terms + terms, minlength=len(texts) * num_terms
        ).reshape(-1, num_terms)

    def count_hashed_terms(strings: pa.Array, num_terms: int) -> np.ndarray:
        return count_terms(
            (hash_strings(strings) % np.uint64(num_terms)).astype(int)[word_ids],
            num_terms,
        )

    feature_groups = [
        count_hashed_terms(words.dictionary, NUM_WORD_TERMS),
        count_hashed_terms(shapes, NUM_SHAPE_TERMS),
        count_terms(
            _compute_repetition_terms(word_ids, text_indices), NUM_REPETITION_TERMS
        ),
    ]
    return np.sqrt(np.hstack(feature_groups) / np.maximum(word_counts, 1)[:, None])


def predict_knn(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the nearest neighbours' weighted mean label for each row of cosine similarities."""
    if not len(labels):
        return np.full(len(similarities), 0.5)
    kth = -min(neighbours, len(labels))
    cutoffs = np.partition(similarities, kth, axis=1)[:, [kth]]
    rows, nearest = np.divmod(
        np.flatnonzero(similarities >= cutoffs - TIE_TOLERANCE), len(labels)
    )
    # The offset keeps a single exact match from dominating the other neighbours.
    weights = (1.01 - similarities[rows, nearest]) ** -2
    return np.bincount(rows, weights * labels[nearest]) / np.bincount(rows, weights)


def _compute_repetition_terms(
    word_ids: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each word's repetition term, given its dictionary id and the index of its text."""
    words = (text_indices << 32 | word_ids).astype(np.uint64)
    terms = np.zeros(len(words), int)
    terms[1:] = words[1:] == words[:-1]
    # The low bits of a key hold the position, so a trigram's first occurrence sorts first.
    position_bits = np.uint64(len(words).bit_length())
    trigrams = hash_ngrams(words, 3)
    keys = np.sort(
        trigrams << position_bits | np.arange(len(trigrams), dtype=np.uint64)
    )
    repeats = keys[1:][keys[1:] >> position_bits == keys[:-1] >> position_bits]
    terms[(repeats - (repeats >> position_bits << position_bits)).astype(int) + 2] += 2
    return terms


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
