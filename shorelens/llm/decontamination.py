"""Detect exact and near-duplicate benchmark items in documents, using SimHash over item-sized sliding windows.

Texts are split into word shingles, ignoring case and punctuation; in scripts without spaces each character is a word.
A shingle is weighted by the byte length of its words, so runs of short function words count for little. Windows of an
item's length are fingerprinted and looked up by multi-index hashing (Norouzi, Punjani and Fleet, 2012): a fingerprint
within r bits of an item's is within r // m bits of it in one of m blocks, so none is missed. Candidates are then
verified by the exact weighted Jaccard similarity of the two shingle multisets.

Items are indexed in small groups. A window is fingerprinted for a group only if it passes an exact overlap bound for
one of that group's items, so the cost scales with the text and its leaks rather than with the benchmark size. The index
is broadcast to the workers, and the documents are not shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shorelens.llm.batches import (
    WorkerSingleton,
    sizes_to_offsets,
    bounded_slices,
    expand_ranges,
    map_texts,
    text_bytes,
)
from shorelens.llm.words import (
    hash_rows,
    hash_words,
    segmented_words,
    sliding_window_columns,
    shingle_starts,
    split_texts,
)
from shorelens.operators.ordering import KeyedOrdering, sum_before
from shorelens.session import checkpoint_to_parquet

_LEAK_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        ("similarity", pa.float64()),
        ("bit_distance", pa.int32()),
        ("first_word", pa.int64()),
        ("n_words", pa.int64()),
    ]
)
_INDEX_BYTES_PER_BYTE = 8
# Shingles more frequent than this across items are costly to look up, so the overlap bound assumes some are present.
_COMMON_SHINGLE_THRESHOLD = 4
_HITS_PER_STEP = 1 << 18
_SHINGLES_PER_STEP = 1 << 12


@dataclass(frozen=True)
class LeakSearchConfig:
    """A window matches an item of the same length if it is within `radius` bits and reaches `min_similarity`.

    The default radius gives about 95% recall at a similarity of 0.6, and nearly 100% from 0.7 upwards.
    A benchmark whose index would exceed `max_index_bytes` is searched one partition at a time, with the same result.
    """

    shingle_words: int = 3
    min_similarity: float = 0.6
    radius: int = 20
    blocks: int = 7
    max_index_bytes: int = 256 << 20

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.radius < 0
            or not 4 <= self.blocks <= 64
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "Need shingle_words >= 1, radius >= 0, 4 to 64 blocks and 0 < min_similarity <= 1"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row for each row of `docs` and each item of `benchmark` (`item_id`, `text`) that it contains.

    The row describes the most similar window, the first on ties; word positions are zero-based. An item shorter than a
    shingle becomes one shorter shingle, so even a single word is found. Null, empty and wordless texts never match, on
    either side. A document shorter than an item is compared with it as a whole, and long texts are not truncated.
    Items are deduplicated, but documents are not. IDs may be null. Other columns are ignored, and the result is empty
    if either input is.
    """

    def find_partition_leaks(items: DataFrame) -> DataFrame:
        return docs.select(
            "doc_id", _leaks_column(items, config).alias("leaks")
        ).select("doc_id", F.inline("leaks"))

    *earlier_parts, last_part = _parts(benchmark, config)
    return reduce(
        DataFrame.union,
        [
            *(
                checkpoint_to_parquet(find_partition_leaks(items))
                for items in earlier_parts
            ),
            find_partition_leaks(last_part),
        ],
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of `docs` for which `find_leaks` reports no match, unchanged."""
    *earlier_parts, last_part = _parts(benchmark, config)
    for items in earlier_parts:
        docs = checkpoint_to_parquet(
            docs.where(F.size(_leaks_column(items, config)) == 0)
        )
    return docs.where(F.size(_leaks_column(last_part, config)) == 0)


class Shingles(NamedTuple):
    """The concatenated shingles of several texts, with the offsets that delimit each text in `borders`."""

    hashes: np.ndarray
    weights: np.ndarray
    borders: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> "Shingles":
        words, offsets = split_texts(texts, segmented_words)
        return cls(
            hash_words(words),
            np.fromiter(map(len, words), np.int32, len(words)),
            offsets,
        )

    def joined(self, size: int) -> "Shingles":
        """Combine each sliding window of `size` shingles into a single shingle."""
        starts, offsets = shingle_starts(self.borders, size)
        hashes = hash_rows(sliding_window_columns(self.hashes, size))
        weights = sum(sliding_window_columns(self.weights, size))
        return Shingles(hashes[starts], weights[starts], offsets)

    def text_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.borders, places, side="right") - 1

    def fingerprints(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute each window's SimHash by a weighted majority vote per bit. Windows must be sorted by start."""
        max_stops = np.maximum.accumulate(stops)
        segment_sizes = (
            np.minimum(max_stops, np.append(starts[1:], max_stops[-1:])) - starts
        )
        simhashes = np.empty(len(starts), np.uint64)
        for chunk in bounded_slices(segment_sizes + 1, _SHINGLES_PER_STEP):
            # Prefix sums over only the shingles covered by a window give each window's votes in one subtraction.
            last = chunk.stop - 1
            covered = expand_ranges(
                starts[chunk],
                np.append(segment_sizes[chunk][:-1], max_stops[last] - starts[last]),
            )[1]
            bits = np.unpackbits(
                self.hashes[covered].view(np.uint8), bitorder="little"
            ).reshape(-1, 64)
            prefix_sums = np.zeros((len(covered) + 1, 64), np.int32)
            np.cumsum(
                (2 * bits.view(np.int8) - 1) * self.weights[covered, None],
                axis=0,
                out=prefix_sums[1:],
            )
            votes = (
                prefix_sums[np.searchsorted(covered, stops[chunk])]
                - prefix_sums[np.searchsorted(covered, starts[chunk])]
            )
            simhashes[chunk] = np.packbits(votes > 0, bitorder="little").view("<u8")
        return simhashes

    def similarities(
        self, windows: Iterable[tuple[int, int]], target: Iterable[tuple[int, int]]
    ) -> Iterator[float]:
        """Yield the weighted Jaccard similarity of each window to the (hash, weight) pairs in `target`.

        Windows must be in ascending order. Only the shingles that enter or leave the window are processed.
        """
        unmatched_weight = defaultdict(int)
        for shingle, weight in target:
            unmatched_weight[shingle] += weight
        hashes = memoryview(self.hashes)
        weights = memoryview(self.weights)
        intersection = 0
        union = sum(unmatched_weight.values())
        prev_start = 0
        prev_stop = 0
        for start, stop in windows:
            for pos in range(prev_start, min(start, prev_stop)):
                unmatched_weight[hashes[pos]] += weights[pos]
                if unmatched_weight[hashes[pos]] > 0:
                    intersection -= weights[pos]
                else:
                    union -= weights[pos]
            for pos in range(max(start, prev_stop), stop):
                if unmatched_weight[hashes[pos]] > 0:
                    intersection += weights[pos]
                else:
                    union += weights[pos]
                unmatched_weight[hashes[pos]] -= weights[pos]
            prev_start, prev_stop = start, stop
            yield intersection / union

    def weighted(self, text: int) -> Iterable[tuple[int, int]]:
        span = slice(*self.borders[text : text + 2])
        return zip(self.hashes[span].tolist(), self.weights[span].tolist())


class HammingIndex:
    """Finds all fingerprints within Hamming distance `radius` of a query, in its group of `GROUP` consecutive entries.

    For each block and group, a lookup table maps every block value to a bitmask of candidate fingerprints.
    """

    GROUP = 32

    def __init__(self, fingerprints: np.ndarray, radius: int, n_blocks: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for low, high in pairwise(
            np.linspace(0, 64, n_blocks + 1).astype(int).tolist()
        ):
            flip_masks = [
                sum(1 << bit for bit in flipped_bits)
                for n_flips in range(radius // n_blocks + 1)
                for flipped_bits in combinations(range(high - low), n_flips)
            ]
            bitmasks = np.zeros(
                (math.ceil(len(fingerprints) / self.GROUP), 1 << high - low), np.uint32
            )
            for member in range(self.GROUP):
                neighbours = self._block(fingerprints[member :: self.GROUP], low, high)[
                    :, None
                ] ^ np.array(flip_masks)
                bitmasks[np.arange(len(neighbours))[:, None], neighbours] |= 1 << member
            self._tables.append((low, high, bitmasks))

    @staticmethod
    def bytes_per_fingerprint(n_blocks: int) -> int:
        return n_blocks * 2 ** math.ceil(64 / n_blocks) // 8

    def search(
        self, queries: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, fingerprint index and Hamming distance of each match."""
        candidate_masks = np.zeros(len(queries), "<u4")
        for low, high, bitmasks in self._tables:
            candidate_masks |= bitmasks[groups, self._block(queries, low, high)]
        query_indices, members = np.divmod(
            np.flatnonzero(
                np.unpackbits(candidate_masks.view(np.uint8), bitorder="little")
            ),
            self.GROUP,
        )
        candidates = self.GROUP * groups[query_indices] + members
        distances = np.bitwise_count(
            queries[query_indices] ^ self._fingerprints[candidates]
        )
        matches = np.flatnonzero(distances <= self._radius)
        return query_indices[matches], candidates[matches], distances[matches]

    @staticmethod
    def _block(fingerprints: np.ndarray, low: int, high: int) -> np.ndarray:
        return fingerprints.view(np.int64) >> low & (1 << high - low) - 1


class BenchmarkIndex:
    """Index of all `items` (`item_id`, binary `text`) that contain words, with one sub-index per shingle size."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig):
        n_words = np.array(
            [len(segmented_words(text)) for text in items["text"].to_pylist()], int
        )
        length_order = np.argsort(n_words, kind="stable")
        shingle_sizes = np.minimum(n_words[length_order], config.shingle_words)
        self._indexes = [
            _ItemIndex(items.take(length_order[shingle_sizes == size]), size, config)
            for size in set(shingle_sizes.tolist()) - {0}
        ]

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = Shingles.words(texts)
        leaks_by_text = [[] for _ in range(len(texts))]
        for index in self._indexes:
            for text_idx, leak in index.leaks(words):
                leaks_by_text[text_idx].append(leak)
        return pa.array(leaks_by_text, pa.list_(_LEAK_TYPE))


class _ItemIndex:
    """Index over shingles of `size` words. Items must be sorted by ascending length."""

    def __init__(self, items: pa.Table, size: int, config: LeakSearchConfig):
        self._size = size
        self._min_similarity = config.min_similarity
        self._ids = items["item_id"].to_pylist()
        self._items = shingles = Shingles.words(items["text"].combine_chunks()).joined(
            size
        )
        self._lengths = np.diff(shingles.borders)
        self._index = HammingIndex(
            shingles.fingerprints(shingles.borders[:-1], shingles.borders[1:]),
            config.radius,
            config.blocks,
        )
        # Items with the same length and group need the same windows, so the first one is their representative.
        group_starts = np.arange(len(items)) // HammingIndex.GROUP * HammingIndex.GROUP
        self._leaders = np.maximum(
            np.searchsorted(self._lengths, self._lengths), group_starts
        )

        self._keys, self._holders, self._needed = self._telling_shingles()
        self._slot_shift = np.uint64(64 - max(20, (8 * len(self._keys)).bit_length()))
        self._may_be_known = np.zeros(1 << 64 - int(self._slot_shift), bool)
        self._may_be_known[self._keys >> self._slot_shift] = True

    def leaks(self, words: Shingles) -> Iterator[tuple[int, tuple]]:
        """Yield the text index and a `_LEAK_TYPE` tuple for each item found in each text."""
        shingles = words.joined(self._size)
        best_matches = {}
        for starts, items in self._hopeful_windows(shingles):
            for (item_idx, text_idx), rows in groupby(
                self._near_windows(shingles, starts, items), itemgetter(0, 1)
            ):
                *_, window_starts, window_stops, distances = zip(*rows)
                similarities = list(
                    shingles.similarities(
                        zip(window_starts, window_stops), self._items.weighted(item_idx)
                    )
                )
                best_idx = similarities.index(max(similarities))
                if similarities[best_idx] >= self._min_similarity:
                    window = (
                        -similarities[best_idx],
                        window_starts[best_idx],
                        window_stops[best_idx],
                        distances[best_idx],
                    )
                    best_matches[item_idx, text_idx] = min(
                        window, best_matches.get((item_idx, text_idx), window)
                    )
        for (item_idx, text_idx), (
            neg_similarity,
            start,
            stop,
            distance,
        ) in best_matches.items():
            word_span = (
                start - int(shingles.borders[text_idx]),
                stop - start + self._size - 1,
            )
            yield text_idx, (self._ids[item_idx], -neg_similarity, distance, *word_span)

    def _telling_shingles(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the inverted index: sorted shingle hashes, the item for each, and each item's minimum overlap weight.

        A window must share `min_similarity` of an item's weight. Common shingles are assumed present for up to half of
        that; they are left out of the index and subtracted from the minimum overlap.
        """
        hashes, weights, offsets = self._items
        item_indices = np.repeat(
            np.arange(len(self._lengths), dtype=np.int32), self._lengths
        )
        _, codes, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        order = np.lexsort((-counts[codes], item_indices))
        codes, weights, cum_weights = (
            codes[order],
            weights[order],
            sizes_to_offsets(weights[order]),
        )
        min_overlap = np.diff(cum_weights[offsets]) * (
            self._min_similarity * (1 - 1e-9)
        )
        is_assumed_present = (counts[codes] > _COMMON_SHINGLE_THRESHOLD) & (
            cum_weights[1:] - cum_weights[offsets[item_indices]]
            <= min_overlap[item_indices] / 2
        )
        min_overlap -= np.add.reduceat(weights * is_assumed_present, offsets[:-1])

        postings = np.flatnonzero(~is_assumed_present)
        postings = postings[
            np.unique(
                codes[postings] << 32 | item_indices[postings], return_index=True
            )[1]
        ]
        return (
            hashes[order[postings]],
            item_indices[postings],
            np.ceil(min_overlap).astype(np.int64),
        )

    def _hopeful_windows(
        self, shingles: Shingles
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the starts and items of candidate windows that reach their item's minimum overlap, in bounded batches."""
        positions = np.flatnonzero(
            self._may_be_known[(shingles.hashes >> self._slot_shift).view(np.int64)]
        )
        unique_hashes, codes = np.unique(
            shingles.hashes[positions], return_inverse=True
        )
        posting_starts, posting_ends = (
            np.searchsorted(self._keys, unique_hashes, side)[codes]
            for side in ("left", "right")
        )
        for chunk in bounded_slices(posting_ends - posting_starts, _HITS_PER_STEP):
            extended_chunk = slice(
                chunk.start,
                np.searchsorted(
                    positions, positions[chunk.stop - 1] + self._lengths[-1]
                ),
            )
            query_indices, postings = expand_ranges(
                posting_starts[extended_chunk],
                posting_ends[extended_chunk] - posting_starts[extended_chunk],
            )
            # Sort hits by (item, position). The packed key puts hits of different items farther apart than any window.
            hits = np.sort(
                self._holders[postings].astype(np.int64) << 32
                | positions[extended_chunk][query_indices]
            )
            items, hit_positions = hits >> 32, hits & 0xFFFFFFFF
            cum_weights = sizes_to_offsets(shingles.weights[hit_positions])
            threshold_hits = np.append(hits, 1 << 62)[
                np.searchsorted(cum_weights[1:], cum_weights[:-1] + self._needed[items])
            ]

            # A window with this as its first hit must start after the previous hit, and late enough to include the hit
            # that reaches the minimum overlap.
            slack = np.minimum(
                np.diff(hits, prepend=-(1 << 32)),
                self._lengths[items] - (threshold_hits - hits),
            )
            items, hit_positions, slack = (
                values[slack > 0] for values in (items, hit_positions, slack)
            )
            text_starts, text_ends = (
                shingles.borders[shingles.text_of(hit_positions) + side]
                for side in (0, 1)
            )
            min_starts = np.maximum(hit_positions - slack + 1, text_starts)
            max_starts = np.minimum(
                hit_positions, np.maximum(text_ends - self._lengths[items], text_starts)
            )
            hit_indices, starts = expand_ranges(
                min_starts, np.maximum(max_starts - min_starts + 1, 0)
            )
            yield starts, items[hit_indices]

    def _near_windows(
        self, shingles: Shingles, starts: np.ndarray, items: np.ndarray
    ) -> Iterable[tuple[int, ...]]:
        """Return (item, text, start, stop, Hamming distance) for windows within the radius, sorted by item and start."""
        window_keys = np.sort(starts << 32 | self._leaders[items])
        starts, representatives = np.divmod(
            window_keys[np.diff(window_keys, prepend=-1) > 0], 1 << 32
        )
        text_indices = shingles.text_of(starts)
        lengths = self._lengths[representatives]
        stops = np.minimum(starts + lengths, shingles.borders[text_indices + 1])
        window_indices, matched_items, distances = self._index.search(
            shingles.fingerprints(starts, stops), representatives // HammingIndex.GROUP
        )
        same_length = np.flatnonzero(
            self._lengths[matched_items] == lengths[window_indices]
        )
        columns = np.stack(
            [
                matched_items,
                text_indices[window_indices],
                starts[window_indices],
                stops[window_indices],
                distances,
            ]
        )
        return zip(
            *columns[
                :, same_length[np.argsort(matched_items[same_length], kind="stable")]
            ].tolist()
        )


def _parts(benchmark: DataFrame, config: LeakSearchConfig) -> list[DataFrame]:
    """Deduplicate the items and partition them by estimated index size. Always returns at least one partition."""
    items = benchmark.select(
        F.col("item_id").cast("long"), text_bytes().alias("text")
    ).distinct()
    ordering = KeyedOrdering(keys=["benchmark"], order=["item_id", "text"])
    index_bytes = f"{HammingIndex.bytes_per_fingerprint(config.blocks) + 100}L + {_INDEX_BYTES_PER_BYTE}L * length(text)"
    cumulative_df = ordering.accumulate(
        ordering.slice(items.withColumn("benchmark", F.lit(0))),
        spent=sum_before(index_bytes),
    )
    partitioned_df = cumulative_df.selectExpr(
        "item_id", "text", f"spent DIV {config.max_index_bytes} AS part"
    )
    part_ids = sorted(
        row.part for row in partitioned_df.select("part").distinct().collect()
    ) or [0]
    return [
        partitioned_df.where(F.col("part") == part_id).drop("part")
        for part_id in part_ids
    ]


def _leaks_column(items: DataFrame, config: LeakSearchConfig) -> Column:
    """Return a column of each text's leaks for one benchmark partition, which is small enough to collect."""
    index = WorkerSingleton(
        items.sparkSession, partial(BenchmarkIndex, items.toArrow(), config)
    )
    return map_texts(
        lambda texts: index.get().leaks(texts),
        from_arrow_type(pa.list_(_LEAK_TYPE)).simpleString(),
    )
