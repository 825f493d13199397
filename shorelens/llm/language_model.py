"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained on a full corpus.

Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended. Each text is left-padded
with enough start tokens to give its first token a full context. No n-grams are pruned.

The model is a folder of sorted hash arrays. `words` maps a token's hash to its ID and frequency. `grams-n` maps an
n-gram's hash to its adjusted count: its frequency at the highest order, and its continuation count (the number of
distinct preceding words) at lower orders. Lower orders also store context statistics: the sum of the adjusted counts
of the n-gram's extensions, and how many of those are 1, 2 and 3+. Discounts are applied at scoring time, so each order
is counted without a join.

No worker needs to map more than `MAX_MAPPED_BYTES` of a model. If the vocabulary exceeds that limit, n-grams are built
from token hashes instead of IDs. If the full model does, scoring routes its lookups to the tasks that map each shard.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.llm.array_files import read_arrays, write_arrays
from shorelens.llm.batches import (
    CHUNK_BYTES,
    WorkerSingleton,
    map_texts,
    build_struct_array,
    text_bytes,
    chunk_by_text_size,
)
from shorelens.llm.hash_arrays import (
    MAX_OPEN_SHARDS,
    ShardedHashTable,
    downcast_unsigned,
    shard_file,
    build_shard_arrays,
)
from shorelens.llm.routed_lookups import LookupTable, map_with_lookups
from shorelens.llm.tallies import BLOCK_SCHEMA, KeyedCounts, reduce_shards, to_blocks
from shorelens.llm.words import (
    hash_rows,
    hash_words,
    sliding_window_columns,
    shingle_starts,
    split_on_whitespace,
    split_texts,
)
from shorelens.session import get_task_count
from shorelens.storage.folders import Folder

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too uniform to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
MAX_MAPPED_BYTES = 16 << 30

# A space cannot collide with a real token. ID 0 is reserved for unknown words.
_END_TOKEN = b" "
_START_NO, _FIRST_WORD_NO = 1, 2
# Prose introduces a new word every few hundred bytes, so this leaves headroom for a corpus of IDs and checksums.
_BYTES_PER_NEW_WORD = 32
_SUMMARY_FIELDS = ["total", "distinct", "n1", "n2", "n3", "n4", "bytes"]
_SCORES_SCHEMA = "struct<n_tokens long, n_known long, base_score double, score double>"


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model: the location of its arrays, plus metadata and summary statistics."""

    arrays: str
    order: int
    word_shards: int
    gram_shards: int
    has_word_numbers: bool
    size_bytes: int
    train_tokens: int
    vocabulary_size: int
    discounts: list[list[float]]
    empty_context: list[int]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KneserNeyModel":
        return cls(**json.loads(Folder(spark, folder).read("model.json")))

    def score(
        self,
        docs: DataFrame,
        copy_to_workers: bool | None = None,
        max_mapped_bytes: int = MAX_MAPPED_BYTES,
    ) -> DataFrame:
        """Return one row per input row, with the text's log10 probability (`score`) and per-token `perplexity`.

        `base_score` is the log10 probability under a unigram model with add-0.5 smoothing, and `n_known` counts the
        tokens seen in training. A null or empty text is scored as a single end token, and long texts are not
        truncated. Null and duplicate IDs are preserved, and other columns are ignored.

        If the model fits in `max_mapped_bytes`, every worker memory-maps all of it and no shuffle is needed. Arrays on
        a mounted file system are mapped in place; from any other store, Spark copies them to each worker's disk.
        Larger models produce the same scores through `routed_lookups`.
        """
        if _can_memory_map(
            self.size_bytes, max(self.word_shards, self.gram_shards), max_mapped_bytes
        ):
            scored_df = self._score_in_place(docs, copy_to_workers)
        else:
            scored_df = self._score_routed(docs)
        return scored_df.selectExpr(
            "doc_id",
            "scores.n_tokens",
            "scores.n_known",
            f"{self.train_tokens}L AS train_tokens",
            "scores.base_score",
            "scores.score",
            "pow(10, -scores.score / scores.n_tokens) AS perplexity",
        )

    def _score_in_place(
        self, docs: DataFrame, copy_to_workers: bool | None
    ) -> DataFrame:
        should_copy = (
            not self.arrays.startswith("file:")
            if copy_to_workers is None
            else copy_to_workers
        )
        if should_copy:
            docs.sparkSession.sparkContext.addFile(self.arrays, recursive=True)

        def open_tables() -> dict[str, ShardedHashTable]:
            arrays_uri = (
                f"file:{SparkFiles.get(self.arrays.rpartition('/')[2])}"
                if should_copy
                else self.arrays
            )
            return {
                name: ShardedHashTable(f"{arrays_uri}/{name}", *shape)
                for name, shape in self._shapes().items()
            }

        tables = WorkerSingleton(docs.sparkSession, open_tables)
        scores = map_texts(
            lambda texts: _score_texts(self, texts, tables.get()),
            _SCORES_SCHEMA,
            2 * CHUNK_BYTES,
        )
        return docs.select("doc_id", scores.alias("scores"))

    def _score_routed(self, docs: DataFrame) -> DataFrame:
        shapes = self._shapes()
        vocabulary = _load_vocabulary(
            docs.sparkSession, self.arrays, self.word_shards, self.has_word_numbers
        )
        if self.has_word_numbers:
            del shapes["words"]

        def build_lookup_keys(texts: pa.Array) -> dict[str, np.ndarray]:
            hashes, offsets = _tokenize_and_hash(texts)
            padded, _ = _pad_with_start_tokens(
                _to_token_ids(hashes, vocabulary.get()), offsets, self.order
            )
            ngram_keys = {
                f"grams-{n}": hash_rows(sliding_window_columns(padded, n))
                for n in range(1, self.order + 1)
            }
            return {"words": hash_rows([hashes]), **ngram_keys}

        def score_batch(
            texts: pa.Array, lookup_results: Mapping[str, LookupTable]
        ) -> pa.StructArray:
            return _score_texts(
                self, texts, {"words": vocabulary.get(), **lookup_results}
            )

        return map_with_lookups(
            docs, self.arrays, shapes, build_lookup_keys, score_batch, _SCORES_SCHEMA
        ).toDF("doc_id", "scores")

    def _shapes(self) -> dict[str, tuple[int, int]]:
        """Return the shard count and row width of each table."""
        ngram_shapes = {
            f"grams-{n}": (self.gram_shards, _num_count_columns(n, self.order))
            for n in range(1, self.order + 1)
        }
        return {"words": (self.word_shards, 2), **ngram_shapes}


def train_language_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    tokens_per_shard: int = 2_000_000,
    max_mapped_bytes: int = MAX_MAPPED_BYTES,
) -> KneserNeyModel:
    """Train a new model on all texts, including duplicates, and write it to `folder`.

    The folder must be accessible from every executor. Each task needs about 100 bytes times `tokens_per_shard` of
    memory. With no documents, the model contains only the unknown word and assigns it probability 1.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    spark = docs.sparkSession
    model_folder = Folder(spark, folder)
    arrays_uri = f"{model_folder.uri}/arrays-{uuid.uuid4().hex}"
    texts_df = docs.select(text_bytes().alias("text"))

    (corpus_bytes,) = texts_df.selectExpr("coalesce(sum(length(text)), 0)").first()
    word_shards = max(
        get_task_count(spark), corpus_bytes // (_BYTES_PER_NEW_WORD * tokens_per_shard)
    )
    _count_words(texts_df, arrays_uri, word_shards)
    word_stats = _read_table_summaries(spark, arrays_uri, ["words"], word_shards)[
        "words"
    ]

    gram_shards = max(
        get_task_count(spark), -(-word_stats["total"] // tokens_per_shard)
    )
    has_word_numbers = _can_memory_map(
        word_stats["bytes"], word_shards, max_mapped_bytes
    )
    _count_ngrams(
        texts_df,
        arrays_uri,
        order,
        _load_vocabulary(spark, arrays_uri, word_shards, has_word_numbers),
        gram_shards,
    )
    tables = [f"grams-{n}" for n in range(1, order + 1)]
    ngram_stats = _read_table_summaries(spark, arrays_uri, tables, gram_shards)

    total, distinct, n1, n2 = (
        ngram_stats["grams-1"][name] for name in _SUMMARY_FIELDS[:4]
    )
    model = KneserNeyModel(
        arrays=arrays_uri,
        order=order,
        word_shards=word_shards,
        gram_shards=gram_shards,
        has_word_numbers=has_word_numbers,
        size_bytes=sum(stats["bytes"] for stats in (word_stats, *ngram_stats.values())),
        train_tokens=word_stats["total"],
        vocabulary_size=word_stats["distinct"],
        discounts=[
            estimate_discounts(
                *(ngram_stats[table][name] for name in _SUMMARY_FIELDS[2:6])
            )
            for table in tables
        ],
        empty_context=[total, n1, n2, distinct - n1 - n2],
    )
    model_folder.write("model.json", json.dumps(asdict(model), indent=1).encode())
    return model


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return FALLBACK_DISCOUNTS
    ratio = n1 / (n1 + 2 * n2)
    discounts = [
        1 - 2 * ratio * n2 / n1,
        2 - 3 * ratio * n3 / n2,
        3 - 4 * ratio * n4 / n3,
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _can_memory_map(size_bytes: int, n_shards: int, max_mapped_bytes: int) -> bool:
    return size_bytes <= max_mapped_bytes and n_shards <= MAX_OPEN_SHARDS


def _num_count_columns(n: int, order: int) -> int:
    return 1 if n == order else 5


def _score_texts(
    model: KneserNeyModel, texts: pa.Array, tables: Mapping[str, LookupTable]
) -> pa.StructArray:
    hashes, offsets = _tokenize_and_hash(texts)
    token_ids, frequencies = tables["words"].get(hash_rows([hashes])).T
    padded, starts = _pad_with_start_tokens(
        downcast_unsigned(token_ids) if model.has_word_numbers else hashes,
        offsets,
        model.order,
    )

    probabilities = np.full(len(token_ids), 1 / (model.vocabulary_size + 1))
    context_stats = np.array([model.empty_context], float)
    for n, discounts in enumerate(model.discounts, start=1):
        rows = (
            tables[f"grams-{n}"]
            .get(hash_rows(sliding_window_columns(padded, n)))
            .view(np.int64)
        )
        # The n-gram ending at a token provides its count; the preceding n-gram is its context at the next order.
        ngram_starts = starts + model.order - n
        counts = rows[:, 0][ngram_starts]
        discounted_counts = counts - np.array([0, *discounts])[np.minimum(counts, 3)]
        totals = context_stats[:, 0]
        backoff_mass = context_stats[:, 1:] @ discounts
        np.divide(
            discounted_counts + backoff_mass * probabilities,
            totals,
            out=probabilities,
            where=totals > 0,
        )
        if n < model.order:
            context_stats = rows.take(ngram_starts - 1, axis=0)[:, 1:].astype(float)

    unigram_probabilities = (frequencies + 0.5) / (
        model.train_tokens + 0.5 * (model.vocabulary_size + 1)
    )
    return build_struct_array(
        n_tokens=np.diff(offsets),
        n_known=np.add.reduceat(frequencies > 0, offsets[:-1], dtype=np.int64),
        base_score=np.add.reduceat(np.log10(unigram_probabilities), offsets[:-1]),
        score=np.add.reduceat(np.log10(probabilities), offsets[:-1]),
    )


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens, offsets = split_texts(
        texts, lambda text: split_on_whitespace(text) + [_END_TOKEN]
    )
    return hash_words(tokens), offsets


def _load_vocabulary(
    spark: SparkSession, arrays_uri: str, n_shards: int, use_word_ids: bool
) -> WorkerSingleton[ShardedHashTable | None]:
    return WorkerSingleton(
        spark,
        lambda: (
            ShardedHashTable(f"{arrays_uri}/words", n_shards, 2)
            if use_word_ids
            else None
        ),
    )


def _to_token_ids(
    hashes: np.ndarray, vocabulary: ShardedHashTable | None
) -> np.ndarray:
    """Return each token's vocabulary ID, or its hash if no vocabulary is given."""
    return (
        downcast_unsigned(vocabulary.get(hash_rows([hashes]))[:, 0])
        if vocabulary
        else hashes
    )


def _pad_with_start_tokens(
    token_ids: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend start tokens to each text. Return the padded IDs and the start index of each token's longest n-gram."""
    padded = np.insert(token_ids, np.repeat(offsets[:-1], order - 1), _START_NO)
    return (
        padded,
        shingle_starts(offsets + (order - 1) * np.arange(len(offsets)), order)[0],
    )


def _count_words(texts_df: DataFrame, arrays_uri: str, n_shards: int) -> None:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyedCounts]:
        for chunk in chunk_by_text_size(batches):
            hashes, counts = np.unique(
                _tokenize_and_hash(chunk["text"])[0], return_counts=True
            )
            yield KeyedCounts([hashes], [downcast_unsigned(counts)])

    def write_word_shard(shard: int, word_counts: KeyedCounts) -> list:
        # Frequent words get small IDs, which compress well. Shards assign IDs without coordinating.
        ranks = np.argsort(np.argsort(word_counts.counts[0], kind="stable")[::-1])
        word_ids = downcast_unsigned(ranks * n_shards + shard + _FIRST_WORD_NO)
        _write_shard(
            f"{arrays_uri}/words",
            shard,
            word_counts,
            [word_ids, *word_counts.counts],
            kept_bits=64,
        )
        return []

    blocks_df = texts_df.mapInArrow(
        lambda batches: to_blocks(count_partition(batches), n_shards), BLOCK_SCHEMA
    )
    reduce_shards(blocks_df, n_shards, (1, 1), write_word_shard).write.format(
        "noop"
    ).mode("append").save()


def _count_ngrams(
    texts_df: DataFrame,
    arrays_uri: str,
    order: int,
    vocabulary: WorkerSingleton[ShardedHashTable | None],
    n_shards: int,
) -> None:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyedCounts]:
        for chunk in chunk_by_text_size(batches):
            hashes, offsets = _tokenize_and_hash(chunk["text"])
            padded, starts = _pad_with_start_tokens(
                _to_token_ids(hashes, vocabulary.get()), offsets, order
            )
            yield KeyedCounts(
                [column[starts] for column in sliding_window_columns(padded, order)],
                [np.ones(len(starts), np.uint8)],
            )

    def write_ngram_shard(shard: int, ngrams: KeyedCounts) -> Iterator[pa.RecordBatch]:
        _write_shard(
            f"{arrays_uri}/grams-{len(ngrams.keys)}",
            shard,
            ngrams,
            ngrams.counts,
            kept_bits=32,
        )
        return to_blocks(
            _lower_order_counts(ngrams) if len(ngrams.keys) > 1 else [],
            n_shards,
            sender=shard,
        )

    blocks_df = texts_df.mapInArrow(
        lambda batches: to_blocks(count_partition(batches), n_shards), BLOCK_SCHEMA
    )
    for n in range(order, 0, -1):
        blocks_df = reduce_shards(
            blocks_df, n_shards, (n, _num_count_columns(n, order)), write_ngram_shard
        )
    blocks_df.write.format("noop").mode("append").save()


def _lower_order_counts(ngrams: KeyedCounts) -> list[KeyedCounts]:
    """Derive lower-order counts: a continuation count for each n-gram's suffix, and context stats for its prefix."""
    is_observed = ngrams.counts[0] > 0
    token_columns = [column[is_observed] for column in ngrams.keys]
    counts = ngrams.counts[0][is_observed]
    ones = np.ones(len(counts), np.uint8)
    zeros = np.zeros(len(counts), np.uint8)
    count_indicators = [
        mask.view(np.uint8) for mask in (counts == 1, counts == 2, counts > 2)
    ]
    return [
        KeyedCounts(token_columns[1:], [ones, zeros, zeros, zeros, zeros]),
        KeyedCounts(token_columns[:-1], [zeros, counts, *count_indicators]),
    ]


def _write_shard(
    folder: str,
    shard: int,
    keyed_counts: KeyedCounts,
    values: list[np.ndarray],
    kept_bits: int,
) -> None:
    counts = keyed_counts.counts[0]
    summary = [
        int(counts.sum()),
        np.count_nonzero(counts),
        *(np.count_nonzero(counts == k) for k in range(1, 5)),
    ]
    shard_arrays = build_shard_arrays(hash_rows(keyed_counts.keys), values, kept_bits)
    summary.append(sum(array.nbytes for array in shard_arrays.values()))
    write_arrays(
        folder, shard_file(shard), {"summary": np.array(summary, "<i8"), **shard_arrays}
    )


def _read_table_summaries(
    spark: SparkSession, arrays_uri: str, tables: list[str], n_shards: int
) -> dict[str, dict[str, int]]:
    """Return each table's total count, number of nonzero counts, number of counts equal to 1 to 4, and byte size."""

    def read_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in tables:
                files = map(shard_file, batch["id"].to_pylist())
                sums = sum(
                    read_arrays(f"{arrays_uri}/{table}", file)["summary"]
                    for file in files
                )
                yield pa.RecordBatch.from_pylist(
                    [{"name": table, **dict(zip(_SUMMARY_FIELDS, sums.tolist()))}]
                )

    schema = ", ".join(["name string", *(f"`{name}` long" for name in _SUMMARY_FIELDS)])
    partial_sums_df = spark.range(
        n_shards, numPartitions=get_task_count(spark)
    ).mapInArrow(read_summaries, schema)
    totals_df = partial_sums_df.groupBy("name").agg(
        *(F.sum(name).alias(name) for name in _SUMMARY_FIELDS)
    )
    return {row["name"]: row.asDict() for row in totals_df.collect()}
