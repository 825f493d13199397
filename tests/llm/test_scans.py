"""Tests for the pure Spark SQL operators: quality filtering, secret scanning and license detection."""

import base64
import codecs
import math
import random
import re
import time
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shorelens.llm import queries
from shorelens.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from shorelens.llm.licenses import find_licenses
from shorelens.llm.quality import (
    jensen_shannon_distance,
    evaluate_quality,
    build_language_references,
)
from shorelens.llm.secret_scan import (
    find_secrets,
    generate_labelled_samples,
    mask_secrets,
    train_randomness_model,
)
from tests.llm.corpus import (
    documents,
    generate_prose,
    run_reference_sql,
    read_document_texts,
    write_corpus,
)
from tests.support.expected import pick
from tests.support.rows import assert_same_rows, read_table, rows_of

# Secret kind -> (regex, capture group to length-check, minimum length).
REFERENCE_SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def reference_secret_scan(doc_id: int | None, text: str) -> dict:
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    counts = {
        f"n_{kind}": sum(span[1] == rank for span in spans)
        for rank, kind in enumerate(REFERENCE_SECRET_RULES)
    }
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    }


def assert_native_plan(df, capsys) -> None:
    df.explain()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", capsys.readouterr().out)


@pytest.fixture(scope="module")
def randomness(spark):
    return train_randomness_model(
        generate_labelled_samples(documents(spark, [generate_prose(0, 500)]))
    )


def test_quality_metrics_match_reference_sql(spark, corpus_dir, capsys):
    verdicts_df = queries.quality_verdicts(spark, corpus_dir)
    expected = run_reference_sql(corpus_dir, "quality_measures")
    rows = rows_of(verdicts_df)
    assert_same_rows([pick(row, *expected[0]) for row in rows], expected)
    assert all(row["kept"] is False for row in rows if row["base_failed"])
    assert_native_plan(verdicts_df, capsys)


def test_repetition_counts_words_in_repeated_five_grams(spark):
    expected_counts = {
        "a a a a a": 0,
        "a a a a a a": 6,
        "a b c d x a b c d y": 0,
        "a b c d e x e d c b a x a c b d e": 0,
        "a b c d e x a b c d e": 10,
        "a b a b a b a": 7,
    }
    docs = documents(spark, list(expected_counts))
    verdicts = sorted(
        evaluate_quality(docs, build_language_references(docs))
        .select("doc_id", "n_repeat_words")
        .collect()
    )
    assert [row.n_repeat_words for row in verdicts] == list(expected_counts.values())


def test_low_quality_text_is_rejected_with_expected_reason(spark):
    words = generate_prose(99, 200).split()
    five_gram = "b c d e f"
    expected_reasons = {
        " ".join(words): None,
        " ".join(words[:10]): None,
        " ".join(words[:9]): "too_short",
        " ".join([five_gram, *words[:40], five_gram]): None,
        " ".join([five_gram, *words[:39], five_gram]): "repetitive",
        " ".join(words).upper(): "odd_characters",
        " ".join(words[:12]).upper(): None,
        "### ".join(words): "odd_characters",
        " ".join(str(number**3) for number in range(200)): "odd_characters",
        " ".join(word for word in words if len(word) > 5): "odd_words",
    }
    references = build_language_references(
        documents(spark, [generate_prose(seed, 300) for seed in range(10)])
    )
    verdicts = evaluate_quality(
        documents(spark, expected_reasons), references
    ).collect()
    assert [row.reason for row in sorted(verdicts)] == list(expected_reasons.values())


def test_quality_filter_handles_rare_unknown_and_null_languages(spark):
    def make_docs(*rows: tuple[str | None, str]):
        return spark.createDataFrame(
            [(0, *row) for row in rows], "doc_id long, lang string, text string"
        )

    # Simulate another language by applying ROT13 to the generated prose.
    numeric_text = " ".join(str(number**3) for number in range(200))
    foreign_text = codecs.encode(generate_prose(50, 300), "rot13")
    keywords = " ".join(
        {word.lower().strip(".,"): word for word in foreign_text.split()}.values()
    )
    low_quality = [
        ("xx", numeric_text),
        ("yy", numeric_text),
        (None, numeric_text),
        ("zz", keywords),
    ]
    high_quality = [
        ("xx", foreign_text),
        (None, foreign_text),
        *(("en", generate_prose(seed, 300)) for seed in range(40)),
    ]
    references = build_language_references(make_docs(*low_quality, *high_quality))
    reasons = [
        row.reason
        for row in evaluate_quality(
            make_docs(("new", numeric_text), *low_quality), references
        ).collect()
    ]
    assert reasons == ["odd_characters"] * 4 + ["odd_words"]
    assert {
        row.kept
        for row in evaluate_quality(
            make_docs(*high_quality, ("new", generate_prose(99, 300))), references
        ).collect()
    } == {True}


def test_quality_verdicts_agree_with_human_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_table(sample_dir, "labels")}
    rows = [
        row
        for row in rows_of(queries.quality_verdicts(spark, sample_dir))
        if not row["base_failed"]
    ]
    kept_by_label = [
        [row["kept"] for row in rows if labels.get(row["doc_id"]) == label]
        for label in (0, 1)
    ]
    assert sum(kept_by_label[0]) < 0.15 * len(kept_by_label[0]) and sum(
        kept_by_label[1]
    ) > 0.99 * len(kept_by_label[1])


def test_jensen_shannon_distance(spark):
    pairs = [([1, 3], [2, 6]), ([5, 0], [0, 1]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    row = (
        spark.range(1)
        .select(*(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs))
        .first()
    )
    assert list(row) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)), None]
    )


def test_secret_patterns_match_reference(spark, corpus_dir, capsys):
    spans_df = queries.secret_spans(spark, corpus_dir)
    assert_same_rows(
        spans_df.drop("spans"),
        [reference_secret_scan(*row) for row in read_document_texts(corpus_dir)],
    )
    assert_native_plan(spans_df, capsys)


def test_secret_patterns_handle_boundary_cases_and_many_matches(spark, tmp_path):
    # Fragments of fake credentials, concatenated at random.
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "secret",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "🚤",
        "AKIA",
        "ſecret",
    ]
    fragments += ["0123456789a", "bcdef", "f", "A1B2C3D4E5F6G", "H", "x.y-z"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=size)) for size in [*range(60), 20_000]]
    data_dir = write_corpus(
        tmp_path,
        documents=[{"doc_id": i, "text": text} for i, text in enumerate(texts)],
    )
    expected = [reference_secret_scan(*row) for row in enumerate(texts)]
    assert expected[-1]["n_hex"] > 100 and expected[-1]["n_assign"] > 256
    assert_same_rows(queries.secret_spans(spark, data_dir).drop("spans"), expected)


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(
    spark, randomness, tmp_path
):
    # Fake credentials.
    base_spans = {
        '🚤 Token = "0123456789abcdef"': "assign:2:27,hex:11:27",
        "my_api_key:AKIAAAAAAAAAAAAAAA": "assign:3:29,access:11:29",
        "password=twelve.chars": "assign:0:21",
        "password=eleven.char": "",
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[{"doc_id": i, "text": text} for i, text in enumerate(base_spans)],
    )
    for row, expected in zip(
        sorted(queries.secret_spans(spark, data_dir).collect()),
        base_spans.values(),
        strict=True,
    ):
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("random")
            )
            == expected
        )
        assert row.base_sha256 == sha256(expected.encode()).hexdigest()
    value_spans = (
        find_secrets(documents(spark, ["password=twelve.chars"]), randomness)
        .first()
        .secrets
    )
    assert value_spans == [(9, "assign", 21)]


def test_markov_models_distinguish_unseen_keys_from_identifiers(spark, randomness):
    # Fake keys in three encodings.
    rng = random.Random(0)
    encoders = [
        base64.b64encode,
        base64.urlsafe_b64encode,
        lambda key: key.hex().encode(),
    ]
    keys = [
        encode(rng.randbytes(24)).decode() for encode in encoders for _ in range(50)
    ]
    identifiers = """
        getElementsByTagName AbstractSingletonProxyFactoryBean MAX_CONNECTIONS_PER_HOST internationalization
        usr/local/share/documents release-candidate-2024-01-15 test_parse_empty_header Donaudampfschifffahrt
    """.split()
    rows = find_secrets(
        documents(spark, [f"see {token} here" for token in identifiers + keys]),
        randomness,
    ).collect()
    is_random = [
        any(secret.kind == "random" and secret.start == 4 for secret in row.secrets)
        for row in sorted(rows)
    ]
    assert not any(is_random[: len(identifiers)]) and sum(is_random) >= 0.95 * len(keys)


def test_masking_merges_overlapping_secrets_and_preserves_other_text(spark, randomness):
    # Fake credentials.
    hex_digits = "0123456789abcdef"
    expected = {
        f'🚤 token = "x{hex_digits}.{hex_digits}y", then {hex_digits}': '🚤 token = "[SECRET]", then [SECRET]',
        f"{hex_digits} password: short": "[SECRET] password: short",
        f"\ufeff{hex_digits}\ufeff": "\ufeff[SECRET]\ufeff",
        **{
            separator: separator
            for separator in ("-" * 30, "_" * 30, "+-----" * 5, "/" * 30)
        },
        **{
            number: number
            for number in (
                "3.14159265358979323846",
                "6.0221407600000001e23",
                str(7**40),
            )
        },
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    rows = mask_secrets(documents(spark, expected), randomness).collect()
    assert [row.text for row in sorted(rows)] == list(expected.values())


def test_masking_time_is_comparable_to_scan_time_for_many_checksums(spark, randomness):
    def time_query(df) -> tuple:
        start = time.perf_counter()
        return df.first()[0], time.perf_counter() - start

    # 5 MB of synthetic checksums.
    lines = [
        f"{sha256(str(number).encode()).hexdigest()} é{number}"
        for number in range(70_000)
    ]
    docs = documents(spark, ["\n".join(lines)])
    n_secrets, scan_seconds = time_query(
        find_secrets(docs, randomness).select(F.size("secrets"))
    )
    text, mask_seconds = time_query(mask_secrets(docs, randomness).select("text"))
    print(f"Finding took {scan_seconds:.1f} s and masking {mask_seconds:.1f} s")
    assert text.splitlines() == [f"[SECRET] é{number}" for number in range(70_000)]
    assert n_secrets >= 70_000 and mask_seconds < 5 * scan_seconds


def test_license_phrases_match_reference_sql(spark, corpus_dir, capsys):
    labels_df = queries.license_labels(spark, corpus_dir)
    expected = run_reference_sql(corpus_dir, "license_phrases")
    rows = rows_of(labels_df)
    assert_same_rows([pick(row, *expected[0]) for row in rows], expected)
    for row in rows:
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert row["score"] == bool(row["labels"])
    assert_native_plan(labels_df, capsys)


def test_edited_notices_are_aligned_across_diagonals_and_verified(spark):
    words = [f"w{number}" for number in range(40)]
    texts = [
        ["before", *words, *words],
        [*words[:10], "two", "more", *words[10:25], *words[26:]],
        ["other", *words[1:39], "other"],
        words[4:],
        words[:25],
        [
            word
            for i in range(0, 40, 8)
            for word in words[i + 4 : i + 8] + words[i : i + 4]
        ],
    ]
    rows = find_licenses(
        documents(spark, map(" ".join, texts)),
        [LicenseTemplate("w", " ".join(words), 0.8)],
    ).collect()
    assert [
        [(match.first_word, match.n_words, match.similarity) for match in row.matches]
        for row in sorted(rows)
    ] == [
        [(1, 40, 1.0), (41, 40, 1.0)],
        [(0, 41, 1 - 3 / 41)],
        [(0, 40, 1 - 2 / 40)],
        [(0, 36, 1 - 4 / 40)],
        [],
        [],
    ]


def test_reworded_notices_in_comments_are_labelled_correctly(spark):
    texts = [
        "\n * ".join([*words[:6], "reworded", *words[7:]])
        for words in (notice.text.split() for notice in LICENSE_NOTICES)
    ]
    for notice, row in zip(
        LICENSE_NOTICES, sorted(find_licenses(documents(spark, texts)).collect())
    ):
        assert [match.label for match in row.matches if match.similarity < 1] == [
            notice.label
        ]
