"""Test near-duplicate and benchmark leak detection against brute-force pairwise comparisons."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from shorelens.llm import decontamination, queries
from shorelens.llm.decontamination import (
    BenchmarkIndex,
    HammingIndex,
    LeakSearchConfig,
    Shingles,
    drop_leaks,
    find_leaks,
)
from shorelens.llm.near_duplicates import SimHash
from tests.llm.corpus import (
    BENCHMARK_ITEM,
    documents,
    generate_prose,
    read_document_texts,
)
from tests.support.rows import assert_same_rows, read_table, rows_of


def compute_simhash(weighted_hashes: list[tuple[int, int]]) -> int:
    votes = [
        sum(
            weight if value >> bit & 1 else -weight for value, weight in weighted_hashes
        )
        for bit in range(64)
    ]
    return sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    return compute_simhash(
        [(xxh64_intdigest(b" ".join(shingle), 42), 1) for shingle in shingles]
    )


def components(nodes: set[int], edges: list[tuple[int, int]]) -> dict[int, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            component_by_node |= dict.fromkeys(
                component_by_node[a] | component_by_node[b],
                component_by_node[a] | component_by_node[b],
            )
    return component_by_node


def find_hamming_pairs(nodes: set[int], max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in nodes
        for b in nodes
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_and_components_match_reference(spark, corpus_dir):
    fingerprints = [
        (doc_id, fingerprint(text)) for doc_id, text in read_document_texts(corpus_dir)
    ]
    nodes = {simhash for _, simhash in fingerprints}
    component_by_node = components(nodes, find_hamming_pairs(nodes, 3))
    expected = []
    for doc_id, simhash in fingerprints:
        members = [
            other_id
            for other_id, other_simhash in fingerprints
            if other_simhash in component_by_node[simhash]
        ]
        min_doc_id = min(
            (member for member in members if member is not None), default=None
        )
        expected.append(
            dict(
                doc_id=doc_id,
                fingerprint=f"{simhash:016x}",
                component_id=min_doc_id,
                component_size=len(members),
            )
        )
    assert_same_rows(queries.near_duplicates(spark, corpus_dir), expected)


@pytest.mark.parametrize("distance", range(8))
def test_components_match_brute_force_for_clusters_spanning_many_blocks(
    spark, distance
):
    rng, nodes = random.Random(distance), set()
    for cluster_size, n_bits in [(150, 14), *[(3, 64)] * 150]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(n_bits), rng.randint(0, distance + 1))
            nodes.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": sorted(nodes)}))
    edges = (
        SimHash(max_distance=distance, block_size=16).links(fingerprints_df).collect()
    )
    assert components(nodes, edges) == components(
        nodes, find_hamming_pairs(nodes, distance)
    )


@pytest.mark.parametrize(
    ("radius", "blocks"), [(3, 4), (14, 5), (17, 6), (20, 7), (9, 3), (20, 21)]
)
def test_hamming_index_returns_exactly_the_matches_within_radius(radius, blocks):
    rng = np.random.default_rng(radius)
    indexed_hashes = rng.integers(0, 2**64, 200, np.uint64)
    groups = np.arange(200) // HammingIndex.GROUP
    noise = [
        sum(1 << bit for bit in rng.permutation(64)[: radius + i % 2].tolist())
        for i in range(200)
    ]
    query_hashes = indexed_hashes ^ np.array(noise, np.uint64)
    matches = HammingIndex(indexed_hashes, radius, blocks).search(query_hashes, groups)
    is_near = (np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius) & (
        groups[:, None] == groups
    )
    assert np.array_equal(matches[:2], np.nonzero(is_near)) and is_near.sum() >= 100


def test_leaks_match_brute_force_with_single_and_sharded_index(spark, monkeypatch):
    def get_weighted_shingles(text: str) -> list[tuple[int, int]]:
        shingles = Shingles.words(pa.array([text], pa.binary())).joined(3)
        return list(zip(shingles.hashes.tolist(), shingles.weights.tolist()))

    def total_weight(shingle_counts: Counter) -> int:
        return sum(shingle[1] * count for shingle, count in shingle_counts.items())

    rng, items, texts = (
        random.Random(1),
        [generate_prose(800 + i, 12 + 9 * i) for i in range(4)],
        [],
    )
    for i in range(24):
        words = items[i % 4].split()
        for _ in range(i // 6):
            words[rng.randrange(len(words))] = rng.choice(["", "other", "two more"])
        texts.append(
            " ".join(
                [generate_prose(i, i % 3 * 4), *words, generate_prose(-i, i % 2 * 6)]
            )
        )
    texts += [" ".join(items[3].split()[:20]), " ".join(items[3].split()[20:])]
    texts += [
        " ".join(item.split()[n_dropped:]) for item in items for n_dropped in (1, 4)
    ]
    # Add many items with a common prefix, and one with repeated shingles.
    items += [
        f"{generate_prose(700, 5 + i % 9)} {generate_prose(701 + i, 6)}"
        for i in range(40)
    ] + ["one two " * 8]
    texts += [
        f"{items[i]} {generate_prose(700, 13)} {items[i + 9]}" for i in (4, 12)
    ] + ["one two " * 6, "two one " * 20]

    expected = {}
    for doc_id, doc_shingles in enumerate(map(get_weighted_shingles, texts)):
        for item_id, item_shingles in enumerate(map(get_weighted_shingles, items)):
            for start in range(max(len(doc_shingles) - len(item_shingles), 0) + 1):
                window = doc_shingles[start : start + len(item_shingles)]
                similarity = total_weight(
                    Counter(window) & Counter(item_shingles)
                ) / total_weight(Counter(window) | Counter(item_shingles))
                if (
                    similarity >= 0.6
                    and similarity > expected.get((doc_id, item_id), [0])[0]
                ):
                    if (
                        distance := (
                            compute_simhash(window) ^ compute_simhash(item_shingles)
                        ).bit_count()
                    ) <= LeakSearchConfig.radius:
                        expected[doc_id, item_id] = (
                            similarity,
                            distance,
                            start,
                            len(window) + 2,
                        )
    assert (
        12 < sum(doc_id < 26 for doc_id, _ in expected) < 24
        and sum(doc_id >= 26 for doc_id, _ in expected) >= 4
    )

    docs = documents(spark, texts)
    benchmark = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    sharded_config = LeakSearchConfig(max_index_bytes=24_000)
    for config in (LeakSearchConfig(), sharded_config):
        assert {
            row[:2]: row[2:] for row in find_leaks(docs, benchmark, config).collect()
        } == expected
        monkeypatch.setattr(decontamination, "_HITS_PER_STEP", 50)
        monkeypatch.setattr(decontamination, "_SHINGLES_PER_STEP", 20)
    clean_ids = {
        row.doc_id for row in drop_leaks(docs, benchmark, sharded_config).collect()
    }
    assert clean_ids == set(range(len(texts))) - {doc_id for doc_id, _ in expected}


def test_leak_detection_ignores_case_punctuation_and_unicode_form(spark):
    item = f"Straße école {BENCHMARK_ITEM}"
    reformatted_item = item.upper().replace("É", "E\u0301").replace(" ", "** —\n")
    benchmark = documents(spark, [item]).withColumnRenamed("doc_id", "item_id")
    (leak,) = find_leaks(
        documents(spark, [generate_prose(1, 99), f"Read: {reformatted_item}"]),
        benchmark,
    ).collect()
    assert tuple(leak) == (1, 0, 1.0, 0, 1, 32)


def test_detects_item_missing_its_first_or_last_word(spark):
    words = BENCHMARK_ITEM.split()
    texts = [" ".join(words[1:]), None, " ".join(words[:-1]), " ".join(words[:5]), ""]
    benchmark = documents(spark, [BENCHMARK_ITEM]).withColumnRenamed(
        "doc_id", "item_id"
    )
    leaks = find_leaks(documents(spark, texts), benchmark).select(
        "doc_id", "first_word", "n_words"
    )
    assert sorted(leaks.collect()) == [(0, 0, 29), (2, 0, 29)]


def test_detects_nearly_all_items_with_one_word_replaced(spark):
    items = [generate_prose(1000 + i, 20 + i % 30).split() for i in range(200)]
    texts = [
        " ".join([generate_prose(i, 9), *words[:9], "other", *words[10:]])
        for i, words in enumerate(items)
    ]
    benchmark = documents(spark, map(" ".join, items)).withColumnRenamed(
        "doc_id", "item_id"
    )
    leaks = find_leaks(documents(spark, texts), benchmark).collect()
    assert all(leak.doc_id == leak.item_id for leak in leaks) and len(
        leaks
    ) >= 0.98 * len(items)


def test_leak_at_end_of_long_text_is_reported_once_per_distinct_item(spark, odd_dir):
    leak = dict(
        doc_id=41, similarity=1.0, bit_distance=0, first_word=30_000, n_words=30
    )
    short_leak = leak | dict(doc_id=34, item_id=10, first_word=0, n_words=2)
    assert_same_rows(
        queries.benchmark_leaks(spark, odd_dir),
        [leak | {"item_id": 7}, leak | {"item_id": None}, short_leak],
    )


def test_detects_short_items_and_items_in_scripts_without_spaces(spark):
    # Synthetic benchmark questions.
    items = [
        "Photosynthesis",
        "Boyle's",
        "一列火车以每小时六十公里的速度行驶，三小时后走了多远？",
        "รถไฟวิ่งได้ไกลเท่าใดในสามชั่วโมง",
    ]
    texts = [
        "On photosynthesis.",
        "By Boyle's law",
        f"请问{items[2]}答案",
        f"คำถาม{items[3]}",
        items[2].replace("六", "八"),
    ]
    benchmark = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    leaks = find_leaks(
        documents(spark, [*texts, "Boyle photosynthesises 火车"]), benchmark
    )
    actual = sorted(leaks.selectExpr("doc_id", "item_id", "similarity = 1").collect())
    assert actual == [
        (0, 0, True),
        (1, 1, True),
        (2, 2, True),
        (3, 3, True),
        (4, 2, False),
    ]


def build_benchmark_index(
    items: list[str], config: LeakSearchConfig = LeakSearchConfig()
) -> BenchmarkIndex:
    return BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": pa.array(items, pa.binary())}),
        config,
    )


def test_recall_near_similarity_threshold_is_at_least_90_percent():
    items = [generate_prose(i, 25).split() for i in range(2000)]
    texts = pa.array(
        [
            " ".join([*words[:7], "other", *words[8:16], "words", *words[17:]])
            for words in items
        ],
        pa.binary(),
    )
    default_scores, exhaustive_scores = (
        build_benchmark_index(list(map(" ".join, items)), config)
        .leaks(texts)
        .flatten()
        .field("similarity")
        .to_numpy()
        for config in (LeakSearchConfig(), LeakSearchConfig(radius=64))
    )
    recall = (default_scores < 0.62).sum() / (exhaustive_scores < 0.62).sum()
    print(
        f"Recall at the threshold: {recall:.3f} of {(exhaustive_scores < 0.62).sum()}"
    )
    assert (exhaustive_scores < 0.62).sum() > 200 and recall >= 0.9


def test_fingerprinted_window_count_does_not_scale_with_benchmark_size(monkeypatch):
    def spy_search(index, fingerprints, groups):
        query_counts.append(len(fingerprints))
        return original_search(index, fingerprints, groups)

    query_counts = []
    original_search = HammingIndex.search
    items = [f"Which of these {generate_prose(i, 20 + i % 30)}" for i in range(15_000)]
    monkeypatch.setattr(HammingIndex, "search", spy_search)
    texts = pa.array(
        [
            f"Which of these {generate_prose(10**6 + i, 500)} {items[i]}"
            for i in range(100)
        ],
        pa.binary(),
    )
    assert [
        len(build_benchmark_index(items[:size]).leaks(texts).flatten())
        for size in (200, 15_000)
    ] == [100, 100]
    assert query_counts[1] < 1.2 * query_counts[0]


def test_sample_corpus_leaks_equal_substring_matches(spark, sample_dir):
    items = read_table(sample_dir, "benchmark")
    texts = [
        (doc_id, text.casefold()) for doc_id, text in read_document_texts(sample_dir)
    ]
    expected = {
        (doc_id, item["item_id"])
        for item in items
        for doc_id, text in texts
        if item["text"].casefold() in text
    }
    assert {
        (row["doc_id"], row["item_id"])
        for row in rows_of(queries.benchmark_leaks(spark, sample_dir))
    } == expected
