"""Each stage applies its filter or transformation, and clean documents pass through all stages."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from cardsignal.llm import bpe, jobs, packing
from cardsignal.llm.vocabulary import TOKEN_ID_DTYPE
from cardsignal.session import get_shared_folder

# IDs of the synthetic rows appended to the sample data.
NULL, EMPTY, FOREIGN, COPY, NEAR_COPY = range(10_000, 10_005)
EMAIL_ADDRESS = "made.up@example.org"


@pytest.fixture(scope="module")
def planted(sample_data, tmp_path_factory):
    """Return a data directory with edge cases and the ID of a high-quality document with PII."""
    docs = pd.read_parquet(f"{sample_data}/documents.parquet")
    high_quality_ids = (
        pd.read_parquet(f"{sample_data}/labels.parquet").query("quality == 1").doc_id
    )
    pii_doc_id = docs[
        docs.doc_id.isin(high_quality_ids) & (docs.n_chars > 3000)
    ].doc_id.min()
    docs.loc[docs.doc_id == pii_doc_id, "text"] += f" Write to {EMAIL_ADDRESS} today."
    text = docs.set_index("doc_id").text[pii_doc_id]
    cyrillic = "".join(
        chr(0x430 + ord(char) % 32) if char.islower() else char for char in text
    )
    texts = {
        NULL: None,
        EMPTY: "",
        FOREIGN: cyrillic,
        COPY: text,
        NEAR_COPY: f"Also. {text}",
    }
    synthetic_docs = pd.DataFrame(
        {"doc_id": texts.keys(), "text": texts.values(), "n_chars": 0}
    )

    data_dir = tmp_path_factory.mktemp("planted")
    pd.concat([docs, synthetic_docs]).to_parquet(
        data_dir / "documents.parquet", index=False
    )
    shutil.copy(f"{sample_data}/labels.parquet", data_dir)
    return str(data_dir), pii_doc_id


def test_each_stage_produces_expected_output(spark, planted, tmp_path):
    data_dir, pii_doc_id = planted
    docs = jobs.read_table(spark, data_dir, "documents")
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs[name] = docs.toPandas().set_index("doc_id")
        assert name == "packing" or docs.dtypes == input_dtypes

    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    pass_rates = (
        labels.doc_id.isin(outputs["language"].index).groupby(labels.quality).mean()
    )
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.99
    assert not {NULL, EMPTY, FOREIGN} & set(outputs["language"].index)
    assert {COPY, NEAR_COPY} <= set(outputs["language"].index) - set(
        outputs["near_duplicates"].index
    )
    assert EMAIL_ADDRESS in outputs["near_duplicates"].text[pii_doc_id]
    assert EMAIL_ADDRESS not in outputs["pii"].text[pii_doc_id]
    assert outputs["pii"].n_chars[pii_doc_id] == len(outputs["pii"].text[pii_doc_id])
    assert set(outputs["near_duplicates"].index) == set(outputs["pii"].index)
    assert set(outputs["pii"].index) == set(outputs["packing"].index)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_long_texts_duplicates_and_column_name_collisions(
    spark, table, planted, name, stage
):
    data_dir, pii_doc_id = planted
    text = (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")
        .text[pii_doc_id]
    )
    rows = [
        (None, text),
        (-5, text),
        (-5, text),
        (-4, text + " " * 300_000),
        (-2, None),
        (-1, ""),
    ]
    colliding_columns = "score predicted accepted held_out lang_pred kept n_replaced length offset".split()
    docs = table(rows, "doc_id long, text string").selectExpr(
        "*",
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
        *(f"'x' AS `{column}`" for column in colliding_columns),
    )
    result = stage(spark, docs, data_dir)
    if name == "packing":
        result = result.where("piece = 0 AND sequence_id IS NOT NULL")
    else:
        assert result.columns == corpus_pipeline.DOCUMENT_COLUMNS
    dropped_ids = {
        "quality": [-2, -1],
        "language": [-2, -1],
        "near_duplicates": [-4],
    }.get(name, [])
    expected = [doc_id for doc_id, _ in rows if doc_id not in dropped_ids]
    assert [row.doc_id for row in result.orderBy("doc_id").collect()] == expected


def test_sequences_contain_all_tokens_of_redacted_texts(
    spark, table, tmp_path, monkeypatch
):
    texts = [
        f"Write to {EMAIL_ADDRESS} today.",
        "many more words " * 2000,
        "A short one.",
        "",
    ]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    docs = table(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    packed = corpus_pipeline.run(spark, str(tmp_path))

    assembled = packing.assemble_sequences(packed).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()
        for row in assembled
    }
    actual = {doc_id: [] for doc_id in range(len(texts))}
    for piece in packed.orderBy("piece").collect():
        actual[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    expected_df = bpe.encode(
        corpus_pipeline.replace_personal_data(spark, docs, str(tmp_path))
    )
    assert actual == {
        row.doc_id: [*np.frombuffer(row.ids, TOKEN_ID_DTYPE), 0]
        for row in expected_df.collect()
    }


def test_empty_input_returns_no_rows_and_cleans_up_scratch_tables(
    spark, sample_data, tmp_path
):
    for name in ("documents", "labels"):
        empty_df = jobs.read_table(spark, sample_data, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_scratch_dirs = set(shared_dir.glob("scratch-*"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert set(shared_dir.glob("scratch-*")) <= existing_scratch_dirs
