"""Language identification using averaged, hashed subword embeddings (Joulin et al., 2016).

Each character n-gram in a text is hashed to an embedding, and the mean embedding is passed through
a linear layer and a softmax. Embeddings are zero-initialized, so subwords unseen in training, such
as those from another script, push the prediction towards a uniform distribution and rejection.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from cardsignal.llm.batches import iter_chunks
from cardsignal.llm.sampling import collect_sample, downsample

UNDETERMINED = "und"

BUCKET_BITS = 18
MAX_SUBWORD_LENGTH = 4

# An odd 32-bit multiplier with well-distributed bits: 2^32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Maximum number of subword embeddings looked up at once per text, to bound memory use.
SUBWORD_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Input size is bounded by ``sample_size`` times the bucket count.

    Up to ``sample_size`` texts are sampled, balanced across languages if there are enough. Each is
    represented by the counts of all its subwords, without truncation. A fifth of the texts is held
    out for calibration: the threshold is the lowest score, no less than ``least_threshold``, above
    which their predictions reach the target ``precision``.
    """

    sample_size: int = 12_000
    dimensions: int = 16
    steps: int = 2500
    batch_size: int = 4
    excerpts: int = 3
    learning_rate: float = 0.3
    precision: float = 0.98
    least_threshold: float = 0.5
    seed: int = 0


@dataclass
class LanguageModel:
    """A fitted language classifier. ``weights`` include the calibrated temperature."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Fit on the rows of ``docs`` with a non-null ``lang`` and at least one letter in ``text``.

        ``doc_id`` is only used for sampling. If no rows qualify, the model has no languages.
        """
        labels, bags = _sample_training_data(docs, config)
        languages, class_ids = np.unique(labels, return_inverse=True)
        rng = np.random.default_rng(config.seed)
        held_out = np.zeros(len(class_ids), bool)
        for class_id in range(len(languages)):
            held_out[np.flatnonzero(class_ids == class_id)[4::5]] = True

        embeddings, weights = _fit_sgd(
            bags[~held_out], class_ids[~held_out], config, rng
        )
        threshold = config.least_threshold
        if held_out.any():
            means = [
                freqs @ embeddings[ids]
                for ids, freqs in map(_unpack_bag, bags[held_out])
            ]
            logits = np.array(means) @ weights
            inv_temperature = _fit_inverse_temperature(logits, class_ids[held_out])
            weights *= inv_temperature
            threshold = _select_threshold(
                _softmax(logits * inv_temperature), class_ids[held_out], config
            )
        return cls(languages.tolist(), embeddings, weights, threshold)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its probability ``score`` and an ``accepted`` flag to ``docs``.

        Predictions use the full ``text`` and no other column, so identical texts get identical
        results. If the text is null or has no letters, or the model has no languages, the result
        is ``und`` with score 0 and is not accepted. Ties are broken alphabetically by language.
        Existing columns with the same names are overwritten. Empty input yields empty output.
        """
        languages = np.array([*self.languages, UNDETERMINED])
        # The layer is linear, so it can be applied to the embeddings before they are averaged.
        fuse_weights = len(self.languages) <= len(self.weights)
        table = self.embeddings @ self.weights if fuse_weights else self.embeddings
        layer = np.eye(len(self.languages)) if fuse_weights else self.weights
        broadcast_table = docs.sparkSession.sparkContext.broadcast(table)

        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            class_ids = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            for row, text in enumerate(texts):
                if layer.size and len(ids := subword_ids(text.as_py())):
                    probabilities = _softmax(
                        _mean_embedding(broadcast_table.value, ids) @ layer
                    )
                    class_ids[row], scores[row] = (
                        probabilities.argmax(),
                        probabilities.max(),
                    )
            return pa.StructArray.from_arrays(
                [languages[class_ids], scores], ["lang_pred", "score"]
            )

        prediction = predict_language("text")
        return docs.withColumns(
            {
                "lang_pred": prediction["lang_pred"],
                "score": prediction["score"],
                "accepted": prediction["score"] > self.threshold,
            }
        )


def subword_ids(text: str | None) -> np.ndarray:
    """Return the hash bucket of each character n-gram, or an empty array if there are no letters.

    The text is lowercased, and each run of non-letters is collapsed to a single space.
    """
    codepoints = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), np.uint32)
    is_letter = codepoints - ord("a") < 26
    non_ascii = np.flatnonzero(codepoints > 127)
    is_letter[non_ascii] = np.char.isalpha(codepoints[non_ascii].view("U1"))
    keep_mask = is_letter | np.concatenate([[True], is_letter[:-1]])
    normalized = np.where(is_letter, codepoints, np.uint32(ord(" ")))[keep_mask]
    if len(normalized) == 1:
        return normalized[:0]
    ngram_hashes = [normalized * HASH_MULTIPLIER]
    for offset in range(1, MAX_SUBWORD_LENGTH):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] ^ normalized[offset:]) * HASH_MULTIPLIER
        )
    return np.concatenate(ngram_hashes) >> np.uint32(32 - BUCKET_BITS)


def _mean_embedding(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    total = np.zeros(table.shape[1])
    for start in range(0, len(ids), SUBWORD_BATCH_SIZE):
        batch = table.take(ids[start : start + SUBWORD_BATCH_SIZE], axis=0)
        total += np.ones(len(batch), table.dtype) @ batch
    return total / len(ids)


def _pack_bag(text: str | None) -> bytes | None:
    """Return the compressed bucket counts of the full text, or None if it has no letters."""
    buckets, counts = np.unique(subword_ids(text), return_counts=True)
    values = np.concatenate([np.diff(buckets, prepend=0), counts]).astype("<u4")
    # Split into byte planes: the high bytes are nearly all zero and compress best when contiguous.
    byte_planes = values.view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(byte_planes.tobytes()) if len(buckets) else None


def _unpack_bag(bag: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode a packed bag of subwords into distinct bucket ids and their relative frequencies."""
    byte_planes = np.frombuffer(zstandard.decompress(bag), np.uint8).reshape(4, -1)
    deltas, counts = byte_planes.T.copy().view("<u4").reshape(2, -1)
    return np.cumsum(deltas, dtype=np.int64), (counts / counts.sum()).astype(np.float32)


def _sample_training_data(
    docs: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the language labels and packed bags of subwords for a stratified sample of texts."""

    def count_subwords(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            bags = pa.array(map(_pack_bag, chunk["text"].to_pylist()), pa.binary())
            yield chunk.drop_columns("text").append_column("bag", bags).drop_null()

    labelled = docs.select("doc_id", col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    downsampled = downsample(labelled, "doc_id", config.sample_size, strata="lang")
    candidates = downsampled.select("lot", "lang", "text")
    bags = candidates.mapInArrow(count_subwords, "lot double, lang string, bag binary")
    sample = collect_sample(bags, config.sample_size)
    return sample["lang"].to_numpy(), sample["bag"].to_numpy()


def _fit_sgd(
    bags: np.ndarray,
    class_ids: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the embeddings and weights by stochastic gradient descent on the cross-entropy loss.

    Training covers every full text at least once. Each example is augmented with ``excerpts``
    small random samples of its subwords so that the model also handles short texts.
    """
    embeddings = np.zeros((1 << BUCKET_BITS, config.dimensions), np.float32)
    shape = config.dimensions, class_ids.max(initial=-1) + 1
    weights = rng.normal(scale=config.dimensions**-0.5, size=shape).astype(np.float32)
    steps = max(config.steps, -(-len(bags) // config.batch_size)) if len(bags) else 0
    batches = np.resize(rng.permutation(len(bags)), (steps, config.batch_size))
    for step, rows in enumerate(batches):
        learning_rate = config.learning_rate * (1 - step / steps)
        weight_grad = 0
        for row in rows:
            ids, freqs = _unpack_bag(bags[row])
            features = _augment_with_excerpts(freqs, config.excerpts, rng)
            bag_embeddings = embeddings.take(ids, axis=0)
            hidden = features @ bag_embeddings
            error = _softmax(hidden @ weights)
            error[:, class_ids[row]] -= 1
            embeddings[ids] = bag_embeddings - features.T @ (
                learning_rate * error @ weights.T
            )
            weight_grad += hidden.T @ error
        weights -= learning_rate * weight_grad
    return embeddings, weights


def _augment_with_excerpts(
    freqs: np.ndarray, n_excerpts: int, rng: np.random.Generator
) -> np.ndarray:
    """Return one row of bucket frequencies for the full text, then one per random excerpt."""
    excerpt_size = 32 << int(rng.integers(3))
    cdf = np.cumsum(freqs)
    samples = np.searchsorted(
        cdf, rng.random((n_excerpts, excerpt_size), np.float32) * cdf[-1]
    )
    flat_indices = samples + np.arange(n_excerpts)[:, None] * len(freqs)
    counts = np.bincount(flat_indices.ravel(), minlength=n_excerpts * len(freqs))
    return np.concatenate([freqs, counts / excerpt_size], dtype=np.float32).reshape(
        -1, len(freqs)
    )


def _fit_inverse_temperature(logits: np.ndarray, class_ids: np.ndarray) -> float:
    """Return the inverse temperature that maximizes the likelihood of the calibration labels.

    Label smoothing adds a pseudocount of one error; otherwise a perfectly classified sample would
    drive the optimum to infinity.
    """
    smoothing = 1 / (len(class_ids) + 2)
    targets = (
        np.eye(logits.shape[1])[class_ids] * (1 - smoothing)
        + smoothing / logits.shape[1]
    )
    factors = np.geomspace(0.05, 20, 60).tolist()
    return max(
        factors, key=lambda f: np.sum(targets * np.log(_softmax(logits * f) + 1e-30))
    )


def _select_threshold(
    probabilities: np.ndarray, class_ids: np.ndarray, config: TrainingConfig
) -> float:
    descending_order = np.argsort(-probabilities.max(axis=1))
    scores = probabilities.max(axis=1)[descending_order]
    n_correct = np.cumsum((probabilities.argmax(axis=1) == class_ids)[descending_order])
    valid_cutoffs = np.flatnonzero(
        n_correct >= config.precision * np.arange(1, len(n_correct) + 1)
    )
    # Use the minimum threshold if label noise means the target precision would reject half the texts.
    n_accepted = valid_cutoffs.max(initial=0) + 1
    if n_accepted == len(scores) or 2 * n_accepted <= len(scores):
        return config.least_threshold
    return max(float(scores[n_accepted]), config.least_threshold)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
