"""Pipeline that converts raw documents into packed training sequences.

The stages are quality filtering, language filtering, near-duplicate removal, PII replacement and
sequence packing, in that order.

Every stage processes texts without truncation and returns empty output for empty input. Columns
outside ``DOCUMENT_COLUMNS`` are pruned regardless of name. Nulls in columns other than ``text`` are
passed through and never cause a document to be dropped. Duplicate rows are all kept or all dropped.
"""

from pyspark.sql import DataFrame, SparkSession

from cardsignal.llm import jobs
from cardsignal.llm.near_duplicates import drop_near_duplicates
from cardsignal.llm.pii import replace_pii
from cardsignal.llm.scratch import Scratch

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at or above the quality classifier's threshold.

    The classifier is trained on the ``labels`` table in ``sf_dir``. Null and empty texts are always
    dropped. If no document is labeled, all remaining documents are kept.
    """
    scored_df = jobs.with_quality(docs, jobs.read_table(spark, sf_dir, "labels"))
    return scored_df.filter("predicted = 1").select(DOCUMENT_COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is identified with sufficient confidence.

    The model is trained on all documents in ``sf_dir``, so ``docs`` needs no ``lang`` labels and
    upstream filtering does not affect the model. Null texts, texts with no letters and texts with
    tied language scores are dropped.
    """
    train_df = jobs.read_table(spark, sf_dir, "documents")
    return (
        jobs.with_language(docs, train_df).filter("accepted").select(DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster.

    Documents with a null ID or no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and update ``n_chars`` to match.

    Documents without PII, including null and empty texts, are returned unchanged.
    """
    pseudonymized_df = replace_pii(
        docs.select(DOCUMENT_COLUMNS), jobs.get_surrogate_key(spark)
    )
    n_chars_expr = "IF(n_replaced > 0, length(text), n_chars) AS n_chars"
    return pseudonymized_df.selectExpr("doc_id", "text", "lang", "source", n_chars_expr)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids``, assigned sequence and offset.

    Use ``packing.assemble_sequences`` to convert the result to one row per sequence. A null or
    empty text yields one chunk containing only the separator. Duplicate rows are packed separately.
    """
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        # Packing materializes its own chunks, so its result stays valid after scratch cleanup.
        return packing_stage(spark, docs, sf_dir)
