from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from shorelens.llm import queries
from shorelens.llm.packing import (
    HarmonicPacking,
    pack_documents,
    rebuild_padded_sequences,
    unpack_sequences,
)
from shorelens.llm.tokenizer import load_encoder
from shorelens.session import checkpoint_to_parquet
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    BENCHMARK_ITEM,
    documents,
    make_edge_case_documents,
    reference_token_ids,
    generate_prose,
    write_corpus,
)
from tests.support.rows import assert_same_rows, rows_of


def test_pipeline_filters_redacts_and_packs_documents(spark, tmp_path):
    clean_texts = {
        doc_id: generate_prose(doc_id, 150 + 40 * doc_id) for doc_id in range(1, 16)
    }
    # The token below is a fake credential.
    dirty_texts = {
        20: "### ".join(generate_prose(20, 200).split()),
        21: clean_texts[3],
        22: clean_texts[15].replace(" ", "\n", 4) + " more",
        23: f"{generate_prose(23, 100)} {BENCHMARK_ITEM} {generate_prose(24, 100)}",
        24: f"{generate_prose(25, 100)} token=0123456789abcdefXYZ",
    }
    folder = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text, "lang": "en"}
            for doc_id, text in (clean_texts | dirty_texts).items()
        ],
        benchmark=[{"item_id": 1, "text": BENCHMARK_ITEM}],
    )
    tokens_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, folder).collect()):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected = clean_texts | {24: f"{generate_prose(25, 100)} token=[SECRET]"}
    assert tokens_by_doc == {
        doc_id: [*reference_token_ids(queries.BYTE_VOCABULARY_FILE, text), 0]
        for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    ("stage", "dropped_ids"),
    [
        (corpus_pipeline.keep_good_quality, [30, 31, 32, 33, 34, 35, 37, 38, 39]),
        (corpus_pipeline.keep_one_of_each, [3, 3, 31, 32, 42, 43]),
        (corpus_pipeline.keep_uncontaminated, [34, 41]),
    ],
)
def test_filters_preserve_edge_case_rows_and_conflicting_columns(
    spark, odd_dir, stage, dropped_ids
):
    docs_df = queries.read_table(spark, odd_dir, "documents")
    filtered_df = checkpoint_to_parquet(stage(spark, docs_df, odd_dir))
    expected = rows_of(docs_df)
    for doc_id in dropped_ids:
        expected.remove(next(row for row in expected if row["doc_id"] == doc_id))
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(filtered_df, expected)


def test_masking_changes_only_secrets_and_lengths(spark, odd_dir):
    docs_df = queries.read_table(spark, odd_dir, "documents")
    masked_df = checkpoint_to_parquet(
        corpus_pipeline.hide_secrets(spark, docs_df, odd_dir)
    )
    original_rows = make_edge_case_documents()
    rows = rows_of(masked_df)
    assert masked_df.dtypes == docs_df.dtypes and len(rows) == len(original_rows)
    assert [
        row["doc_id"]
        for row in rows
        if row["text"] not in {row["text"] for row in original_rows}
    ] == [40]
    assert all(
        row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        for row in rows
    )
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def test_packing_preserves_all_token_ids_of_edge_case_rows(spark, odd_dir):
    pieces = corpus_pipeline.pack_sequences(
        spark, queries.read_table(spark, odd_dir, "documents"), odd_dir
    ).collect()
    token_counts = Counter(
        (piece.doc_id, token_id)
        for piece in pieces
        for token_id in np.frombuffer(piece.ids, "<u4").tolist()
    )
    expected = [
        (
            row["doc_id"],
            [*reference_token_ids(queries.BYTE_VOCABULARY_FILE, row["text"] or ""), 0],
        )
        for row in make_edge_case_documents()
    ]
    assert token_counts == Counter(
        (doc_id, token_id) for doc_id, token_ids in expected for token_id in token_ids
    )


@pytest.mark.parametrize(
    "packing",
    [corpus_pipeline.PACKING, HarmonicPacking(capacity=12, classes=3, pad_id=258)],
)
def test_padded_sequences_round_trip_regardless_of_piece_order(spark, odd_dir, packing):
    encoder = load_encoder(spark, queries.BYTE_VOCABULARY_FILE, end_id=0)
    sequences_df = checkpoint_to_parquet(
        pack_documents(
            queries.read_table(spark, odd_dir, "documents"), encoder, packing
        )
    )
    pieces_df = unpack_sequences(sequences_df).repartition(3, "ids_crc32")
    assert_same_rows(
        rebuild_padded_sequences(pieces_df, packing),
        rows_of(sequences_df.drop("pieces")),
    )
    assert rebuild_padded_sequences(pieces_df.filter("false"), packing).isEmpty()


def test_stages_preserve_minimal_id_and_text_schema(spark, odd_dir):
    docs_df = documents(spark, [generate_prose(seed, 200) for seed in range(5)]).select(
        "doc_id", "text"
    )
    for stage in (corpus_pipeline.keep_good_quality, corpus_pipeline.hide_secrets):
        assert_same_rows(stage(spark, docs_df, odd_dir), rows_of(docs_df))


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.packed_pieces,
        queries.benchmark_leaks,
        queries.secret_spans,
        queries.stored_tokens,
        queries.quality_verdicts,
        queries.near_duplicates,
        queries.license_labels,
        queries.toxicity_scores,
        queries.token_length_histogram,
        queries.language_model_scores,
        queries.vector_codes,
        queries.piece_round_trip,
        queries.whitened_embeddings,
    ],
)
def test_empty_tables_return_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
