"""Predefined queries over a directory containing `documents`, `benchmark`, `labels` and `embeddings` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.llm.decontamination import find_leaks
from shorelens.llm.language_model import train_language_model
from shorelens.llm.license_templates import BASE_PHRASES
from shorelens.llm.licenses import find_licenses
from shorelens.llm.near_duplicates import near_duplicate_groups
from shorelens.llm.packing import pack_documents, unpack_sequences
from shorelens.llm.quality import evaluate_quality, build_language_references
from shorelens.llm.secret_scan import (
    RULES,
    WHOLE_MATCH_RULES,
    find_secrets,
    generate_labelled_samples,
    train_randomness_model,
)
from shorelens.llm.sentence_pieces import load_sentencepiece_model, round_trip
from shorelens.llm.token_counts import length_histogram, with_suffix_sums
from shorelens.llm.token_store import read_token_store, write_token_store
from shorelens.llm.tokenizer import load_encoder
from shorelens.llm.toxicity import train_toxicity_model
from shorelens.llm.vector_codes import compress_vectors, with_label_error
from shorelens.llm.vectors import QuantizationGrid
from shorelens.llm.whitening import fit_whitening
from shorelens.session import new_scratch_path

BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
NUM_FOLDS = 5
WHITENED_COMPONENTS = 8


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether a row is in `fold`, one of `NUM_FOLDS` deterministic folds. Rows with a null id are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return the position of each piece."""
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"),
        load_encoder(spark, BYTE_VOCABULARY_FILE, end_id=0),
    )
    return unpack_sequences(sequences).drop("ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document, with their positions."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end` spans, with counts and a digest of the pattern-based matches."""
    docs = read_table(spark, data_dir, "documents")
    secrets = find_secrets(
        docs, train_randomness_model(generate_labelled_samples(docs)), WHOLE_MATCH_RULES
    )
    format_spans_sql = "array_join(transform({}, one -> concat_ws(':', one.kind, one.start, one.end)), ',')".format
    return secrets.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, one -> one.kind = '{rule.kind}'))) AS n_{rule.kind}"
            for rule in RULES
        ),
        "sha2({}, 256) AS base_sha256".format(
            format_spans_sql("filter(secrets, one -> one.kind <> 'random')")
        ),
        f"{format_spans_sql('secrets')} AS spans",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, then read back each document's offset, token count and checksum."""
    store_path = new_scratch_path(spark, "tokens")
    write_token_store(
        read_table(spark, data_dir, "documents"),
        load_encoder(spark, WORD_VOCABULARY_FILE, end_id=2),
        store_path,
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using references built from the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(docs, build_language_references(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and best match similarity, with base phrase matches reported separately."""
    licenses = find_licenses(read_table(spark, data_dir, "documents"))
    return licenses.withColumn(
        "base", F.filter("matches", lambda match: match["template"] < len(BASE_PHRASES))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.similarity), 0) AS score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with one fold of labels held out of training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(0)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        F.size("passages").alias("n_passages"),
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and quantile of each document token length, and how much a context limit of that length retains."""
    docs = read_table(spark, data_dir, "documents")
    return with_suffix_sums(
        length_histogram(docs, load_encoder(spark, BYTE_VOCABULARY_FILE))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability under a trigram model of the corpus, with one fold held out of training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1)
    model = train_language_model(
        docs.filter(~is_held_out), new_scratch_path(spark, "language-model")
    )
    scores = model.score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's hex-encoded four-byte code, with the squared quantisation error per vector and per label."""
    codebooks, codes = compress_vectors(
        read_table(spark, data_dir, "embeddings"), carried=["vec_id", "label"]
    )
    return with_label_error(codes).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{codebooks.digest()}' AS codebooks_sha256",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return round_trip(
        read_table(spark, data_dir, "documents"),
        load_sentencepiece_model(spark, SENTENCEPIECE_MODEL_FILE),
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's whitened coordinate on each leading component, or null for zero-variance components.

    `deviation` overflows 64 bits at a few million vectors and becomes null; `wide_deviation` always holds the value.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    model = fit_whitening(
        embeddings, WHITENED_COMPONENTS, QuantizationGrid(offset=100_000)
    )
    component_numbers = F.lit(
        list(range(1, min(WHITENED_COMPONENTS, len(model.sums)) + 1))
    ).cast("array<int>")
    component_index = F.col("component") - 1
    return (
        model.whiten(embeddings)
        .withColumn("component", F.explode(component_numbers))
        .select(
            "vec_id",
            "component",
            F.lit(model.n).cast("long").alias("n"),
            F.col("deviation").try_cast("long").alias("deviation"),
            F.get("whitened", component_index).alias("whitened"),
            F.coalesce(
                F.get(F.lit(model.explained), component_index), F.lit(0.0)
            ).alias("explained"),
            F.lit(model.identity_error(embeddings)).alias("identity_error"),
            F.col("deviation").alias("wide_deviation"),
        )
    )
