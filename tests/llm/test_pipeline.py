"""Corpus pipeline tests on a small synthetic corpus with low-quality text, repeated passages and duplicates."""

import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quoteloom.llm.tables import read_corpus_table
from quoteloom.sources.scratch import materialize
from tests.builders import collect_rows
from tests.faults import simulate_executor_loss
from tests.llm.helpers import prose, with_conflicting_columns

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32"})

PASSAGE = prose(1000, 60)
LONG_LINE = prose(1001, 30_000)
CLEAN_DOCS = {i: f"{prose(i, 40)}\n{prose(500 + i, 40)}" for i in range(60)}
LOW_QUALITY_DOCS = {
    100 + i: prose(i, 80).upper().replace(" ", "!! ") for i in range(20)
}
INJECTED_DOCS = {
    200: f"{prose(200, 40)}\n{PASSAGE}",
    201: f"{PASSAGE}\n{prose(201, 40)}",
    202: CLEAN_DOCS[0],
    203: LONG_LINE,
    204: f"{LONG_LINE} again",
}


def write_corpus(corpus_dir, docs, labels):
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": ["a", "b", None][i % 3],
            "n_chars": text and len(text) or None,
        }
        for i, (doc_id, text) in enumerate(docs)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return each stage's output rows, simulating executor loss before each result is materialized."""
    edge_cases = [(300, None), (301, ""), (None, prose(302, 50)), (1, CLEAN_DOCS[1])]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in CLEAN_DOCS)}
        for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS]
    ]
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        [*(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(), *edge_cases],
        labels,
    )
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    rows_by_stage, input_dtypes = {}, docs_df.dtypes
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        result_df = run_stage(spark, docs_df, corpus_dir)
        simulate_executor_loss(spark)
        docs_df = materialize(result_df)
        rows_by_stage[name] = collect_rows(docs_df)
    return rows_by_stage


def get_texts_by_doc_id(rows):
    return {row["doc_id"]: row["text"] for row in rows}


def test_classifier_drops_low_quality_and_keeps_clean_documents(outputs):
    texts_by_id = get_texts_by_doc_id(outputs["quality_classifier"])
    assert (
        CLEAN_DOCS | INJECTED_DOCS
    ).items() <= texts_by_id.items() and texts_by_id.keys().isdisjoint(LOW_QUALITY_DOCS)


def test_line_dedup_removes_repeated_passages_from_later_documents(outputs):
    expected = {
        **get_texts_by_doc_id(outputs["quality_classifier"]),
        201: prose(201, 40),
    }
    del expected[202]
    assert get_texts_by_doc_id(outputs["line_dedup"]) == expected
    assert all(
        row["n_chars"] == len(row["text"])
        for row in outputs["line_dedup"]
        if row["text"] is not None
    )


def test_near_dedup_keeps_one_document_per_group(outputs):
    doc_id_counts = Counter(row["doc_id"] for row in outputs["simhash_near_dedup"])
    assert doc_id_counts == Counter(
        get_texts_by_doc_id(outputs["line_dedup"]).keys() - {204, 301}
    )


def test_source_mix_upsamples_documents(outputs):
    doc_id_counts = Counter(row["doc_id"] for row in outputs["source_mix"])
    assert max(doc_id_counts.values()) == 2
    assert (
        get_texts_by_doc_id(outputs["source_mix"]).items()
        <= get_texts_by_doc_id(outputs["simhash_near_dedup"]).items()
    )


def test_byte_bpe_encodes_every_document_in_source_mix(outputs):
    mixed_rows = outputs["source_mix"]
    digests = [
        (row["doc_id"], hashlib.sha256((row["text"] or "").encode()).hexdigest())
        for row in mixed_rows
    ]
    assert Counter(
        (row["doc_id"], row["decoded_sha256"]) for row in outputs["byte_bpe"]
    ) == Counter(digests)
    assert all(row["n_tokens"] == len(row["ids"]) for row in outputs["byte_bpe"])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).count() == 0
