"""Check the learned components of four operators against naive reference implementations."""

import math
import random
import re
import shutil
import unicodedata
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from itertools import pairwise
from statistics import median_low

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shorelens.llm import queries, toxicity
from shorelens.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from shorelens.llm.licenses import find_licenses
from shorelens.llm.secret_scan import (
    KEY_CHARACTERS,
    KEY_CLASSES,
    generate_labelled_samples,
)
from shorelens.llm.words import plain_words
from tests.llm.corpus import documents, fold, read_document_texts
from tests.support.rows import assert_same_rows, read_table, rows_of


def classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character in " \t\n\v\f\r":
        return 1
    if category in ("Ll", "Lo", "Lm") or category[0] == "M":
        return 0
    return (
        5 if character in "!#%&*/@\\_" else {"L": 2, "N": 3, "P": 4}.get(category[0], 5)
    )


def extract_bare_words(text: str) -> list[str]:
    """Return lowercased words with trailing punctuation stripped, replacing non-alphabetic ones with empty strings."""
    words = (word.decode().lower().rstrip(".,;:!?") for word in text.encode().split())
    return [
        word if all(unicodedata.category(char)[0] in "LM" for char in word) else ""
        for word in words
    ]


def jensen_shannon_distance(counts, reference_freqs) -> float | None:
    if not sum(counts):
        return None
    observed = np.divide(counts, sum(counts))
    reference = np.divide(reference_freqs, sum(reference_freqs))
    kl_sum = sum(
        prob * math.log2(2 * prob / (p + q))
        for p, q in zip(observed, reference)
        for prob in (p, q)
        if prob
    )
    return math.sqrt(abs(kl_sum) / 2)


def test_quality_distances_and_verdicts_match_reference(spark, corpus_dir):
    def count_char_classes(text: str) -> np.ndarray:
        return np.bincount(
            np.array([classify_character(character) for character in text], int),
            minlength=6,
        )

    def round_half_up(value: float) -> float:
        return float(Decimal(str(value)).quantize(Decimal("0.001"), ROUND_HALF_UP))

    docs = [
        (row["doc_id"], row["lang"], row["text"] or "")
        for row in read_table(corpus_dir, "documents")
    ]
    doc_counts, histograms, ranks, all_top_words = (
        Counter(lang for _, lang, text in docs if text),
        {},
        {},
        [],
    )
    for language in doc_counts:
        texts = [text for _, lang, text in docs if text and lang == language]
        word_counts = Counter(
            word for text in texts for word in extract_bare_words(text)
        )
        top_words = [
            word
            for _, word in sorted(
                (-count, word)
                for word, count in word_counts.items()
                if word and count > 1
            )
        ][:16]
        word_freqs = [word_counts[word] / word_counts.total() for word in top_words] + [
            0
        ] * (16 - len(top_words))
        medians = map(
            median_low,
            zip(
                *(
                    map(round_half_up, count_char_classes(text) / len(text))
                    for text in texts
                )
            ),
        )
        histograms[language] = np.array([*medians, *word_freqs, 1 - sum(word_freqs)])
        ranks[language] = {word: rank for rank, word in enumerate(top_words)}
        all_top_words += [
            (word_counts[word], rank, word) for rank, word in enumerate(top_words)
        ]
    corpus_histogram = np.median(
        [histograms[language] for language in doc_counts.elements()], axis=0
    )
    ranks[None] = {word: rank for _, rank, word in sorted(all_top_words)}

    expected = []
    for doc_id, lang, text in docs:
        baseline = (
            (doc_counts[lang] * histograms[lang] + 10 * corpus_histogram)
            / (doc_counts[lang] + 10)
            if lang
            else corpus_histogram
        )
        word_ranks = np.array(
            [ranks[lang].get(word, 16) for word in extract_bare_words(text)], int
        )
        char_distance = jensen_shannon_distance(count_char_classes(text), baseline[:6])
        word_distance = jensen_shannon_distance(
            np.bincount(word_ranks, minlength=17), baseline[6:]
        )
        is_char_outlier = len(
            text
        ) >= 200 and char_distance**2 > 0.15**2 + 20 / len(text)
        is_word_outlier = len(
            word_ranks
        ) >= 30 and word_distance**2 > 0.2**2 + 4.5 / len(word_ranks)
        ngrams = list(zip(*(text.encode().split()[offset:] for offset in range(5))))
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
        is_kept = (
            len(word_ranks) >= 10
            and 5 * len(repeated_positions) <= len(word_ranks)
            and not is_char_outlier
            and not is_word_outlier
        )
        expected.append(
            {
                "doc_id": doc_id,
                "kept": is_kept,
                "char_distance": char_distance,
                "word_distance": word_distance,
            }
        )
    assert_same_rows(
        queries.quality_verdicts(spark, corpus_dir).select(*expected[0]),
        expected,
        tolerance=1e-6,
    )


@pytest.mark.parametrize("corpus_dir", ["sample_dir", "odd_dir"], indirect=True)
def test_markov_model_secret_spans_match_reference(spark, corpus_dir):
    bigram_counts = {True: Counter(), False: Counter()}
    for token, is_random in generate_labelled_samples(
        queries.read_table(spark, corpus_dir, "documents")
    ).collect():
        bigram_counts[is_random].update(
            bigram
            for bigram in pairwise(token or "")
            if set(bigram) <= set(KEY_CHARACTERS)
        )

    @cache
    def transition_prob(is_random: bool, a: str, b: str) -> float:
        def count_transitions(from_chars: str, to_chars: str) -> int:
            return sum(
                count
                for (x, y), count in bigram_counts[is_random].items()
                if x in from_chars and y in to_chars
            )

        from_class, to_class = (
            next(char_class for char_class in KEY_CLASSES if character in char_class)
            for character in (a, b)
        )
        class_prob = (
            (1 + count_transitions(from_class, to_class))
            / (4 + count_transitions(from_class, KEY_CHARACTERS))
            / len(to_class)
        )
        bigram_weight = (
            0.85
            * count_transitions(a, KEY_CHARACTERS)
            / (count_transitions(a, KEY_CHARACTERS) + len(KEY_CHARACTERS))
        )
        return (
            bigram_weight
            * count_transitions(a, b)
            / max(count_transitions(a, KEY_CHARACTERS), 1)
            + (1 - bigram_weight) * class_prob
        )

    expected = [
        {"doc_id": doc_id, "span": f"random:{candidate.start()}:{candidate.end()}"}
        for doc_id, text in read_document_texts(corpus_dir)
        for candidate in re.finditer("[A-Za-z0-9+/_-]{16,}", text)
        if np.mean(
            [
                math.log2(
                    transition_prob(True, *bigram) / transition_prob(False, *bigram)
                )
                for bigram in pairwise(candidate[0])
            ]
        )
        >= 0.75
    ]
    spans_df = queries.secret_spans(spark, corpus_dir).selectExpr(
        "doc_id", "explode(split(spans, ',')) AS span"
    )
    assert expected
    assert_same_rows(spans_df.filter("startswith(span, 'random')"), expected)


def find_similar_spans(
    words: list[str], template_words: list[str], min_similarity: float
) -> list[tuple]:
    """Return (start, size, similarity) for spans that reach `min_similarity` by word-level edit distance.

    Spans are selected greedily, best first, skipping any that start too close to an already selected span.
    """
    spans = []
    max_edits = int(len(template_words) * (1 / min_similarity - 1) + 1e-9)
    for start in range(len(words)):
        distances = list(range(len(template_words) + 1))
        for size, word in enumerate(
            words[start : start + 2 * len(template_words)], start=1
        ):
            prev_distances, distances = distances, [size]
            for i, template_word in enumerate(template_words):
                distances.append(
                    min(
                        prev_distances[i] + (word != template_word),
                        prev_distances[i + 1] + 1,
                        distances[i] + 1,
                    )
                )
            spans.append(
                (
                    distances[-1] / max(size, len(template_words)),
                    abs(size - len(template_words)),
                    start,
                    size,
                )
            )
    selected = []
    for span in sorted(span for span in spans if 1 - span[0] + 1e-9 >= min_similarity):
        if all(abs(span[2] - other[2]) > 2 * max_edits for other in selected):
            selected.append(span)
    return sorted((start, size, 1 - distance) for distance, _, start, size in selected)


@pytest.mark.parametrize(
    ("n_words", "min_similarity"), [(30, 0.8), (12, 0.7), (5, 0.8)]
)
def test_license_matches_equal_brute_force_search(spark, n_words, min_similarity):
    def mutate_template() -> list[str]:
        words = list(template_words)
        for _ in range(rng.randrange(n_words // 3 + 2)):
            i = rng.randrange(len(words))
            words[i : i + rng.randrange(2)] = rng.choice(
                [[], ["other"], [rng.choice(template_words)]]
            )
        return words

    def sample_fragment() -> list[str]:
        return rng.choice(
            [
                template_words[:6],
                template_words[-6:],
                template_words[3:9],
                ["other"] * 3,
                [],
            ]
        )

    rng = random.Random(n_words)
    template_words = [rng.choice(["the", f"w{i}", f"w{i}"]) for i in range(n_words)]
    texts = [
        sample_fragment()
        + sample_fragment()
        + mutate_template()
        + sample_fragment()
        + mutate_template()
        + sample_fragment()
        for _ in range(60)
    ]
    template = LicenseTemplate("w", " ".join(template_words), min_similarity)
    rows = sorted(
        find_licenses(documents(spark, map(" ".join, texts)), [template]).collect()
    )
    assert [
        [(match.first_word, match.n_words, match.similarity) for match in row.matches]
        for row in rows
    ] == [find_similar_spans(words, template_words, min_similarity) for words in texts]


def test_finds_verbatim_notice_between_repeated_prefix_and_suffix(spark):
    texts = [
        " ".join(words[:6] * 8 + words + words[-6:] * 8)
        for words in (notice.text.split() for notice in LICENSE_NOTICES)
    ]
    for template_index, row in enumerate(
        sorted(find_licenses(documents(spark, texts), LICENSE_NOTICES).collect())
    ):
        assert [
            match.similarity
            for match in row.matches
            if match.template == template_index
        ] == [1]


def test_toxicity_scores_equal_brute_force_search(spark, corpus_dir):
    def find_segment_scores(
        prefix_sums: np.ndarray, positions: list[int]
    ) -> list[float]:
        """Score the maximum-sum segment bounded by the positive scores at `positions`, then recurse left and right."""
        if not positions:
            return []
        best_score, a, b = max(
            (prefix_sums[b + 1] - prefix_sums[a], a, b)
            for a in positions
            for b in positions
            if a <= b
        )
        left = positions[: positions.index(a)]
        right = positions[positions.index(b) + 1 :]
        return [
            *find_segment_scores(prefix_sums, left),
            best_score,
            *find_segment_scores(prefix_sums, right),
        ]

    docs_df, labels_df = (
        queries.read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.train_toxicity_model(
        docs_df, labels_df.filter(~queries.in_fold(0))
    )
    expected = []
    word_scores = model.lexicon.words
    stem_scores = model.lexicon.stems
    background_score = model.lexicon.background
    for doc_id, text in read_document_texts(corpus_dir):
        words = [word.decode() for word in plain_words(text.encode())]
        scores = np.array(
            [
                word_scores.get(word, stem_scores.get(word[:4], background_score))
                for word in words
            ]
        )
        segment_scores = find_segment_scores(
            np.cumsum([0, *scores]), np.flatnonzero(scores > 0).tolist()
        )
        p_values = [
            -math.expm1(-model.law.rate * len(words) * math.exp(-model.law.decay * x))
            for x in segment_scores
        ]
        significant = [p_value for p_value in p_values if p_value <= 0.05]
        surprisal = -sum(map(math.log, significant or sorted(p_values)[:1]))
        score = 1 / (
            1 + math.exp(-model.intercept - model.slope * math.log1p(surprisal))
        )
        expected.append(
            (doc_id, fold(doc_id) == 0, score, int(score >= 0.5), len(significant))
        )
    result_df = queries.toxicity_scores(spark, corpus_dir)
    assert_same_rows(
        result_df,
        [dict(zip(result_df.columns, row)) for row in expected],
        tolerance=1e-6,
    )


def test_lexicon_includes_all_toxic_words_regardless_of_frequency(spark):
    # 120,000 synthetic toxic words, each appearing in exactly one document.
    toxic_texts = [
        " ".join(f"zork{doc_index}x{i}" for i in range(20_000))
        for doc_index in range(6)
    ]
    clean_texts = [
        " ".join(random.Random(seed).sample([f"w{i}" for i in range(9000)], 9000))
        for seed in range(90)
    ]
    docs_df = documents(spark, toxic_texts + clean_texts)
    config = toxicity.ToxicityTrainingConfig(min_evidence=1)
    lexicon = toxicity.train_toxicity_model(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id < 6) toxic"), config
    ).lexicon
    prior = 120_001 / (120_001 + 810_001)
    smoothed_rate = (1 + prior) / 2
    assert lexicon.words.keys() == set(" ".join(toxic_texts).split())
    assert np.allclose(
        list(lexicon.words.values()),
        math.log(smoothed_rate / prior * (1 - prior) / (1 - smoothed_rate)),
    )


def test_held_out_labels_do_not_affect_toxicity_scores(spark, tiny_dir, tmp_path):
    shutil.copy(f"{tiny_dir}/documents.parquet", tmp_path)
    labels = read_table(tiny_dir, "labels")
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if fold(row["doc_id"]) == 0 else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    assert flipped_labels != labels
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        rows_of(queries.toxicity_scores(spark, tiny_dir)),
    )
