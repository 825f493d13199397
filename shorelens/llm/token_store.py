"""Store a tokenised corpus as binary shard files, sorted by `doc_id`.

A shard holds the concatenated token ids of its documents, in the smallest integer dtype that fits the vocabulary.
Document offsets and `doc_id` values are Elias-Fano encoded, taking about two bytes per document in total instead of
sixteen for two 64-bit arrays. The Parquet table `manifest` lists the shards. Spark commits the manifest, and every
task attempt uses unique file names, so output from failed attempts is never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.llm.array_files import read_arrays, write_arrays
from shorelens.llm.batches import (
    WorkerSingleton,
    sizes_to_offsets,
    bounded_slices,
    text_bytes,
    chunk_by_text_size,
)
from shorelens.llm.elias_fano import EliasFano
from shorelens.llm.tokenizer import TOKEN_ID, Encoder
from shorelens.session import get_task_count
from shorelens.storage.folders import Folder

MANIFEST_SCHEMA = "shard_no long, file string, n_docs long, n_tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TOKENS_PER_BATCH = 1 << 19


class Shard:
    """Reader for one shard file, usable from Spark tasks and data loaders. Documents are indexed from 0."""

    def __init__(self, folder: str, file: str):
        arrays = read_arrays(folder, file)
        self.ids = arrays["ids"]
        self.n_docs, self._n_unnamed, self._least_doc_id = arrays["summary"].tolist()
        self._borders, self._doc_ids = (
            EliasFano(*(arrays[f"{name}.{field}"] for field in EliasFano._fields))
            for name in ("borders", "doc_ids")
        )

    def borders(self, start: int, stop: int) -> np.ndarray:
        """Return the start offsets in `ids` of documents `[start, stop)`, followed by the last one's end offset."""
        return self._borders.select(start, stop + 1).astype(np.int64)

    def document(self, index: int) -> np.ndarray:
        start, end = self.borders(index, index + 1)
        return self.ids[start:end]

    def doc_ids(self) -> pa.Array:
        non_null_ids = (
            self._doc_ids.select(0, self.n_docs - self._n_unnamed).view(np.int64)
            + self._least_doc_id
        )
        return pa.concat_arrays(
            [pa.nulls(self._n_unnamed, pa.int64()), pa.array(non_null_ids)]
        )


def write_token_store(
    docs: DataFrame,
    encoder: WorkerSingleton[Encoder],
    folder: str,
    tokens_per_shard: int = 1 << 24,
) -> None:
    """Tokenise all documents and write them to a new store in `folder`, which must be accessible to every executor.

    A null or empty text is stored as just the encoder's end id. A document is never split across shards, regardless
    of its length. Null ids sort first; rows with duplicate ids are all stored, ordered by a hash of the text. Other
    columns are ignored, and empty input produces a store with no shards.
    """
    folder = Folder(docs.sparkSession, folder).uri

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[_EncodedChunk]:
        for chunk in chunk_by_text_size(batches):
            ids, offsets = encoder.get().encode(chunk["text"])
            yield _EncodedChunk(
                chunk["doc_id"], np.diff(offsets), ids.astype(encoder.get().id_type)
            )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_no = TaskContext.get().partitionId() << 32
        for shard_no, shard in enumerate(
            _coalesce_chunks(encode(batches), tokens_per_shard), first_shard_no
        ):
            file = f"shard-{shard_no:016x}-{uuid.uuid4().hex[:8]}.tokens"
            write_arrays(folder, file, _shard_arrays(shard))
            row = {
                "shard_no": shard_no,
                "file": file,
                "n_docs": len(shard.lengths),
                "n_tokens": len(shard.ids),
            }
            yield pa.RecordBatch.from_pylist([row])

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    sorted_df = texts.repartitionByRange(
        "doc_id", F.xxhash64("text")
    ).sortWithinPartitions("doc_id", F.xxhash64("text"))
    sorted_df.mapInArrow(write_shards, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored documents as a DataFrame with `DOCUMENT_SCHEMA`.

    `start` is the document's token offset within the whole corpus; `ids` holds little-endian 32-bit integers.
    """
    folder = Folder(spark, folder).uri

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = Shard(folder, entry["file"])
            doc_ids = shard.doc_ids()
            offsets = shard.borders(0, shard.n_docs)
            for span in bounded_slices(np.diff(offsets), _TOKENS_PER_BATCH):
                starts, ends = offsets[:-1][span], offsets[1:][span]
                ids = [
                    shard.ids[start:end].astype(TOKEN_ID).tobytes()
                    for start, end in zip(starts, ends)
                ]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[span],
                        "start": entry["start"] + starts,
                        "n_tokens": ends - starts,
                        "ids": ids,
                    }
                )

    # The unpartitioned window is safe because the manifest has only one small row per shard file.
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    shards = manifest.selectExpr(
        "file", "sum(n_tokens) OVER (ORDER BY shard_no) - n_tokens AS start"
    )
    return shards.repartition(get_task_count(spark)).mapInArrow(
        read_shards, DOCUMENT_SCHEMA
    )


class _EncodedChunk(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def _coalesce_chunks(
    chunks: Iterable[_EncodedChunk], min_tokens: int
) -> Iterator[_EncodedChunk]:
    """Merge consecutive chunks until they hold at least `min_tokens` tokens. The last result may be smaller."""

    def concat_buffer() -> _EncodedChunk:
        doc_ids, lengths, ids = zip(*buffer)
        return _EncodedChunk(
            pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)
        )

    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(len(buffered.ids) for buffered in buffer) >= min_tokens:
            yield concat_buffer()
            buffer.clear()
    if buffer:
        yield concat_buffer()


def _shard_arrays(shard: _EncodedChunk) -> dict[str, np.ndarray]:
    doc_ids = shard.doc_ids.drop_null().to_numpy()
    min_id = int(doc_ids[0]) if len(doc_ids) else 0
    arrays = {
        "summary": np.array(
            [len(shard.lengths), shard.doc_ids.null_count, min_id], "<i8"
        )
    }
    for name, values in (
        ("borders", sizes_to_offsets(shard.lengths)),
        ("doc_ids", (doc_ids - min_id).view(np.uint64)),
    ):
        arrays |= {
            f"{name}.{field}": array
            for field, array in EliasFano.encode(values)._asdict().items()
        }
    return arrays | {"ids": shard.ids}
