"""Near-duplicate detection with SimHash (Charikar, 2002), using an inverted index of fingerprint bytes.

Two 64-bit fingerprints within Hamming distance d share at least 8 - d of their 8 bytes. The index has one posting list
of fingerprints per byte position and value. Scanning the posting lists counts the bytes each pair shares; pairs with at
least 8 - d become candidates and are then verified by Hamming distance.

A single index over the corpus would have only 2,048 posting lists, each holding 1/256 of all fingerprints, so the index
is partitioned. Spark groups fingerprints by a subset of their bytes, using enough subsets that every near-duplicate
pair shares a group, and each group is indexed by its remaining bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shorelens.llm.batches import (
    to_bytes_list,
    bounded_slices,
    expand_ranges,
    map_texts,
)
from shorelens.llm.expressions import identity, restore_columns, stash_columns
from shorelens.llm.words import split_on_whitespace
from shorelens.operators.components import with_component
from shorelens.operators.joins import lookup_join, bloom_semi_join, bloom_anti_join
from shorelens.session import checkpoint_to_parquet, get_task_count

HASH_SEED = 42
_PAIRS_PER_STEP = 1 << 19
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class SimHash:
    """Fingerprint texts using shingles of `shingle_words` words, and link those within Hamming distance `max_distance`.

    To handle skew, a group of more than `block_size` fingerprints is hashed into blocks of about that size, and each
    pair of blocks is indexed together. This spreads a large cluster across many tasks without losing any links.
    """

    shingle_words: int = 3
    max_distance: int = 3
    block_size: int = 512

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.block_size < 1
            or not 0 <= self.max_distance <= 7
        ):
            raise ValueError(
                "shingle_words and block_size must be positive, and max_distance from 0 to 7"
            )

    def fingerprint(self) -> Column:
        """Compute each text's fingerprint: the bits set in more than half of its XXH64 shingle hashes, with duplicates.

        Texts are split on ASCII whitespace, and A to Z are lowercased. A text shorter than `shingle_words` is treated
        as a single shingle, and a text with no words has fingerprint 0.
        """
        return map_texts(
            lambda texts: _majority_bits(
                [self._shingle_hashes(text) for text in to_bytes_list(texts)]
            ),
            "long",
        )

    def links(self, fingerprints_df: DataFrame) -> DataFrame:
        """Return edges (`a`, `b`) between distinct `fingerprint` values.

        The edges form the same connected components as the full set of near-duplicate pairs.
        """
        masks_sql = ", ".join(f"{mask}L" for mask in self._group_masks())
        entries_df = fingerprints_df.selectExpr(
            "fingerprint", f"explode(array({masks_sql})) AS mask"
        ).selectExpr("*", "fingerprint & mask AS bytes")
        group_sizes_df = entries_df.groupBy("bytes", "mask").count().filter("count > 1")
        block_pairs_df = (
            lookup_join(entries_df, group_sizes_df, "bytes", "mask")
            .selectExpr(
                "*",
                f"ceil(count / {self.block_size}) AS blocks",
                "pmod(xxhash64(fingerprint), blocks) AS own",
            )
            .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
            .filter("other <> own OR blocks = 1")
            .selectExpr(
                "fingerprint",
                "mask",
                "bytes",
                "least(own, other) AS low",
                "greatest(own, other) AS high",
            )
            .repartition(
                get_task_count(fingerprints_df.sparkSession),
                "mask",
                "bytes",
                "low",
                "high",
            )
            .groupBy("mask", "bytes", "low", "high")
            .agg(F.collect_list("fingerprint").alias("members"))
        )
        return block_pairs_df.select("mask", "members").mapInArrow(
            self._link_cells, "a long, b long"
        )

    def _shingle_hashes(self, text: bytes) -> np.ndarray:
        words = split_on_whitespace(text)
        shingles = zip(
            *(words[offset:] for offset in range(min(self.shingle_words, len(words))))
        )
        return np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
        )

    def _group_masks(self) -> list[int]:
        """Return byte masks such that every near-duplicate pair matches on at least one.

        By the pigeonhole principle, at least half of a pair's equal bytes fall in the same half of the fingerprint.
        """
        bytes_per_mask = (8 - self.max_distance + 1) // 2
        subsets = [
            subset
            for half in (range(4), range(4, 8))
            for subset in combinations(half, bytes_per_mask)
        ]
        return [
            int.from_bytes(
                [255 * (i in subset) for i in range(8)], "little", signed=True
            )
            for subset in subsets
        ]

    def _link_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
            for chunk in bounded_slices(all_sizes**2 // 2, _PAIRS_PER_STEP):
                sizes = all_sizes[chunk]
                fingerprints = batch["members"][chunk].flatten().to_numpy()
                masks = np.repeat(batch["mask"][chunk].to_numpy(), sizes)
                a, b, shared_bytes = _count_shared_bytes(
                    fingerprints, np.repeat(np.arange(len(sizes)), sizes), masks
                )

                is_candidate = shared_bytes >= 8 - self.max_distance
                a, b = a[is_candidate], b[is_candidate]
                is_match = (
                    np.bitwise_count(
                        (fingerprints[a] ^ fingerprints[b]).view(np.uint64)
                    )
                    <= self.max_distance
                )
                roots = fingerprints[
                    _leaders(len(fingerprints), a[is_match], b[is_match])
                ]
                yield pa.record_batch(
                    {
                        "a": fingerprints[roots != fingerprints],
                        "b": roots[roots != fingerprints],
                    }
                )


def near_duplicate_groups(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return one row per input row, with its `fingerprint` and the smallest ID in its component as `component_id`.

    Links are transitive. Null and empty texts have fingerprint 0 and are linked like any other; long texts are not
    truncated. Duplicate rows share a component, but rows that only share an ID may not. `component_id` is null if all
    IDs in the component are null. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df = checkpoint_to_parquet(
        docs.select("doc_id", simhash.fingerprint().alias("fingerprint"))
    )
    groups_df = _groups(fingerprints_df, F.col("doc_id"), simhash)
    return lookup_join(fingerprints_df, groups_df, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "first AS component_id", "size AS component_size"
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Deduplicate `docs` to exactly one row per component of `near_duplicate_groups`, preserving all columns.

    The row with the smallest ID is kept, nulls last. Ties are broken by text hash, and exact duplicates are collapsed.
    """
    fingerprints_df = checkpoint_to_parquet(
        docs.select(identity(), simhash.fingerprint().alias("fingerprint"))
    )
    groups_df = checkpoint_to_parquet(
        _groups(fingerprints_df, F.col("identity"), simhash)
    )
    duplicate_keys_df = checkpoint_to_parquet(
        lookup_join(
            fingerprints_df, groups_df.filter("size > 1"), "fingerprint"
        ).select("identity")
    )

    # Only shuffle documents that may have a duplicate.
    keyed_docs_df = docs.select(identity(), *stash_columns(docs))
    deduplicated_df = (
        bloom_semi_join(keyed_docs_df, "identity", duplicate_keys_df)
        .dropDuplicates(["identity"])
        .join(
            groups_df.selectExpr("first AS identity").distinct(),
            "identity",
            "left_semi",
        )
    )
    return restore_columns(
        bloom_anti_join(keyed_docs_df, "identity", duplicate_keys_df).unionByName(
            deduplicated_df
        ),
        docs,
    )


def _groups(
    fingerprints_df: DataFrame, sort_key: Column, simhash: SimHash
) -> DataFrame:
    """For each distinct fingerprint, return its component's minimum `sort_key` (`first`) and row count (`size`)."""
    distinct_df = checkpoint_to_parquet(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("size")
        )
    )
    labeled_df = checkpoint_to_parquet(
        with_component(distinct_df, "fingerprint", simhash.links(distinct_df))
    )
    components_df = labeled_df.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    return lookup_join(
        labeled_df.select("fingerprint", "component"), components_df, "component"
    ).drop("component")


def _majority_bits(hashes: list[np.ndarray]) -> pa.Array:
    """For each array, return the bits that are set in more than half of its values."""
    sizes = np.array([len(doc_hashes) for doc_hashes in hashes])
    bin_offsets = np.repeat(256 * np.arange(len(sizes)), sizes)
    bit_counts = [
        np.bincount(bin_offsets + column, minlength=256 * len(sizes)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for column in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > sizes[:, None], bitorder="little").view(
            "<i8"
        )
    )


def _count_shared_bytes(
    fingerprints: np.ndarray, group_ids: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return index pairs of fingerprints that co-occur in a posting list of their group, and their shared byte counts.

    All fingerprints in a group share the masked bytes, so those are counted without being indexed. A single-byte mask
    is still indexed, since that byte alone can be enough for a link.
    """
    byte_values = fingerprints.view(np.uint8).reshape(-1, 8)
    is_implicit = masks.view(np.uint8).reshape(-1, 8) > 0
    is_implicit &= is_implicit.sum(axis=1, keepdims=True) > 1
    packed_pairs = []
    for position in range(8):
        postings = np.flatnonzero(~is_implicit[:, position])
        posting_keys = group_ids[postings] * 256 + byte_values[postings, position]
        order = np.argsort(posting_keys, kind="stable")
        postings = postings[order]
        posting_keys = posting_keys[order]
        next_indices = np.arange(1, len(posting_keys) + 1)
        left, right = expand_ranges(
            next_indices,
            np.searchsorted(posting_keys, posting_keys, side="right") - next_indices,
        )
        packed_pairs.append(postings[left] << 32 | postings[right])
    pairs, counts = np.unique(np.concatenate(packed_pairs), return_counts=True)
    a, b = pairs >> 32, pairs & 0xFFFFFFFF
    return a, b, counts + is_implicit.sum(axis=1)[a]


def _leaders(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given the edges (a, b)."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots
