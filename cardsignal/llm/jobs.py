"""Corpus jobs, each of which applies one operator to a full table in a data directory.

The directory contains these Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text).
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    length,
    octet_length,
    sha2,
    transform,
)

from cardsignal.llm import alignment, bpe, packing, vectors
from cardsignal.llm.batches import limit_arrow_batch_size
from cardsignal.llm.conversations import repair_conversations
from cardsignal.llm.decontamination import find_contamination
from cardsignal.llm.exact_search import ApproximationFile
from cardsignal.llm.language import LanguageModel
from cardsignal.llm.licenses import scan_licenses
from cardsignal.llm.main_text import extract_main_text
from cardsignal.llm.multi_index import MultiIndex
from cardsignal.llm.near_duplicates import find_near_duplicate_groups
from cardsignal.llm.pii import replace_pii
from cardsignal.llm.quality import QualityModel
from cardsignal.llm.token_groups import TokenizerPair
from cardsignal.llm.vocabulary import TOKEN_ID_DTYPE

log = logging.getLogger(__name__)

# Spark config key for the secret used to generate PII surrogates, and the fallback when it is unset.
PII_SECRET_CONF = "spark.cardsignal.pii.secret"
DEFAULT_PII_SECRET = "not a secret"


def exact_top_k(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Return the exact top ``k`` by integer inner product for each id divisible by ``query_step``.

    Vectors are first quantized by scaling each component by 256 and rounding down.
    """
    embeddings = vectors.usable(read_table(spark, data_dir, "embeddings"))
    quantized = embeddings.withColumn(
        "embedding", transform("embedding", lambda x: floor(256 * x))
    )
    return ApproximationFile.build(quantized).search(
        quantized.filter(f"vec_id % {query_step} = 0"), k
    )


def approximate_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Return the approximate top ``k`` by inner product for each id divisible by ``query_step``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return MultiIndex.build(embeddings).search(
        embeddings.filter(f"vec_id % {query_step} = 0"), k
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of its ids and text."""
    return bpe.encode(read_table(spark, data_dir, "documents"), and_decode=True).select(
        "doc_id",
        (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2,048-token sequences."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    predictions = with_language(read_table(spark, data_dir, "documents"))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return with_quality(docs, labels).select("doc_id", "held_out", "score", "predicted")


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and count the replacements."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_pii(docs, get_surrogate_key(spark))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses named or quoted in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "repeated_words")


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation repaired to a valid role order, along with the edits applied."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the matching benchmark items.

    ``items_sha256`` is the hash of the matching item ids, sorted as strings and joined by commas.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and report the corpus frequency of its links."""
    docs = read_table(spark, data_dir, "documents")
    tokenizers = TokenizerPair.share(spark)
    return alignment.align(
        docs, tokenizers, alignment.link_counts(docs, tokenizers)
    ).selectExpr(
        "doc_id",
        f"octet_length(a_ids) div {TOKEN_ID_DTYPE.itemsize} AS n_a",
        f"octet_length(b_ids) div {TOKEN_ID_DTYPE.itemsize} AS n_b",
        "n_groups",
        f"octet_length(links) div {2 * TOKEN_ID_DTYPE.itemsize} AS n_links",
        "n_best",
        "count_sum",
        "IF(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256",
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for PII surrogates, warning if it is the default."""
    key = spark.conf.get(PII_SECRET_CONF, DEFAULT_PII_SECRET)
    if key == DEFAULT_PII_SECRET:
        log.warning(
            "%s is not set, so anyone can test guesses at replaced values.",
            PII_SECRET_CONF,
        )
    return key


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize, chunk and pack ``docs``, keeping each chunk's token ids and their checksum."""
    return packing.pack_pieces(
        packing.tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("ids"))
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize, chunk and pack ``docs``, replacing each chunk's token ids with their checksum."""
    chunks = packing.tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("ids"))
    return packing.pack_pieces(chunks.drop("ids"))


def with_language(docs: DataFrame, training_docs: DataFrame | None = None) -> DataFrame:
    """Add language predictions to ``docs``, fitting on ``training_docs`` that are not ``held_out``.

    ``training_docs`` defaults to ``docs``.
    """
    held_out = _is_in_fold(2, folds=4)
    model = LanguageModel.fit(
        (docs if training_docs is None else training_docs).filter(~held_out)
    )
    return model.predict(docs).withColumn("held_out", held_out)


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add quality predictions to ``docs``, fitting on ``labels`` that are not ``held_out``."""
    held_out = _is_in_fold(0, folds=5)
    model = QualityModel.fit(docs, labels.filter(~held_out))
    return model.predict(docs).withColumn("held_out", held_out)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from ``folder`` and limit the session's Arrow batch size."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _is_in_fold(fold: int, folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds == fold
