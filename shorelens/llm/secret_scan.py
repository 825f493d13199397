"""Detect and mask credentials using only Spark SQL.

Regex rules match known secret formats. Any other long run of key characters is scored by two character-level Markov
models, trained on random strings and on ordinary identifiers, and is flagged if the random model is much more likely.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shorelens.llm.expressions import (
    bounded_sample,
    let,
    restore_columns,
    prefix_scan_sql,
    stash_columns,
    total,
    text_or_empty,
    with_sequential_columns,
)

# Characters of hexadecimal, Base32, Base64 and URL-safe keys, grouped into classes that behave alike in identifiers.
KEY_CLASSES = [string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-"]
KEY_CHARACTERS = "".join(KEY_CLASSES)

# Common source code words, so the model learns them even if the training corpus contains no code.
CODE_WORDS = """
    get set add remove create update delete find load save read write parse build check handle start stop open close
    user account session request response message event value name index count length size type class object string
    number list table column file folder path buffer stream client server service manager factory builder provider
    config default context connection exception error result status abstract public static internal application version
    token password access query window height width image button input output format module package library example
"""


@dataclass(frozen=True)
class SecretRule:
    """A regex rule: leftmost non-overlapping matches of `pattern` whose `group` has at least `min_length` characters.

    The group captures the secret and must end the match. Spans cover only the group unless `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Variant of `RULES` whose assignment spans include the variable name.
WHOLE_MATCH_RULES = tuple(replace(rule, whole_match=True) for rule in RULES)
# Variant of `RULES` that skips plain numbers, such as the digits of a measurement, which must not be masked.
MASKED_RULES = (
    *RULES[:-1],
    SecretRule(
        "hex", r"(?<![0-9a-f])(?![0-9]++(?:e[0-9]*+)?(?![0-9a-f]))[0-9a-f]{16,}"
    ),
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 likelihood ratios (random vs. ordinary) for each transition between two `KEY_CHARACTERS`.

    A run of at least `min_length` key characters is classified as random if its mean ratio is at least `min_bits`.
    """

    step_bits: tuple[float, ...]
    min_length: int = 16
    min_bits: float = 0.75

    def bits(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per transition for a string of two or more key characters."""
        ratio_table = F.from_json(F.lit(str(list(self.step_bits))), "array<double>")

        def mean_log_ratio(codes: Column) -> Column:
            positions = F.sequence(F.lit(1), F.size(codes) - 1)
            ratios = F.transform(
                positions,
                lambda i: ratio_table[codes[i - 1] * len(KEY_CHARACTERS) + codes[i]],
            )
            return total(ratios, "double") / (F.size(codes) - 1)

        codes = F.transform(
            F.split(token, ""),
            lambda character: F.instr(F.lit(KEY_CHARACTERS), character) - 1,
        )
        return let(codes, mean_log_ratio)


def train_randomness_model(
    samples: DataFrame, class_weight: float = 0.15
) -> RandomnessModel:
    """Fit both Markov models to `samples` of (`token`, `is_random`), skipping nulls and non-key characters.

    Transition probabilities are smoothed with a character-class model weighted by `class_weight`, so an unseen letter
    pair still scores as ordinary. With no samples the two models are identical and nothing is classified as random.
    """
    transitions = (
        with_sequential_columns(
            samples.filter("length(token) > 1 AND is_random IS NOT NULL"),
            characters="split(token, '')",
        )
        .selectExpr(
            "is_random",
            "inline(arrays_zip(characters, slice(characters, 2, size(characters)))) AS (a, b)",
        )
        .filter(F.col("a").isin(*KEY_CHARACTERS) & F.col("b").isin(*KEY_CHARACTERS))
    )
    # Safe to collect: at most two rows per pair of key characters.
    counts = transitions.groupBy("is_random", "a", "b").count().collect()
    random_probs, ordinary_probs = (
        _transition_probabilities(
            Counter({(a, b): n for label, a, b, n in counts if label == is_random}),
            class_weight,
        )
        for is_random in (True, False)
    )
    return RandomnessModel(
        tuple(round(math.log2(p / q), 4) for p, q in zip(random_probs, ordinary_probs))
    )


def generate_labelled_samples(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Generate synthetic samples for `train_randomness_model` when no labelled data is available.

    Words from at most `max_documents` texts are joined into identifiers in common naming styles, so the ordinary model
    covers the corpus's languages. Numbers and separator lines are also labelled ordinary. The random samples are
    digests of the identifiers, encoded in common key alphabets.
    """
    code_words = docs.sparkSession.range(1).select(
        F.lit(CODE_WORDS).alias("text"), F.lit(1).alias("stride")
    )
    texts = (
        bounded_sample(docs.select(text_or_empty()), max_documents)
        .withColumn("stride", F.lit(6))
        .union(code_words)
    )
    phrases = with_sequential_columns(
        texts,
        words=r"regexp_extract_all(text, r'(?<![\w+/])[A-Za-z][a-z]+(?![\w+/])', 0)",
    ).selectExpr(
        "explode(transform(sequence(1, size(words) + 1, stride), at -> array_join(slice(words, at, 3), ' '))) AS phrase"
    )
    identifier_sql = """elt(int(pmod(draw, 8)) + 1,
        replace(lower(phrase), ' ', ''), replace(lower(phrase), ' ', '_'), replace(lower(phrase), ' ', '/'),
        replace(initcap(phrase), ' ', ''), concat(replace(initcap(phrase), ' ', ''), pmod(draw, 997)),
        concat_ws('-', replace(lower(phrase), ' ', '-'), pmod(draw, 99991), pmod(draw, 97)),
        replace(upper(phrase), ' ', '_'), replace(upper(phrase), ' ', ''))"""
    key_sql = """elt(int(pmod(draw, 7)) + 1,
        md5(phrase), upper(md5(phrase)), digest, translate(digest, '+/', '-_'), translate(digest, '+/', ''),
        lower(translate(digest, '+/', '')), upper(translate(digest, '+/', '')))"""
    separator_or_number_sql = """get(array(repeat('-', 40), repeat('_', 40), repeat('+----', 4), repeat('+', 20), repeat('/', 40),
        string(draw)), int(pmod(draw, 61)))"""
    return phrases.selectExpr(
        "phrase", "xxhash64(phrase) AS draw", "base64(unhex(md5(phrase))) AS digest"
    ).selectExpr(
        f"stack(3, {identifier_sql}, false, {separator_or_number_sql}, false, {key_sql}, true) AS (token, is_random)"
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return one row per input row, with `secrets` as (`start`, `kind`, `end`) spans in code points.

    A span covers only the secret value, not the variable name, unless its rule sets `whole_match`. Spans detected by
    the model have kind `random`. Spans of different kinds may overlap; they are sorted by start, then by rule order,
    with the model last. Null or empty texts have no spans, and long texts are scanned in full. Null and duplicate ids
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    return _with_secrets(docs.select("doc_id", text_or_empty()), model, rules).select(
        "doc_id", "secrets"
    )


def mask_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    rules: Sequence[SecretRule] = MASKED_RULES,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Return `docs` with each span detected by `find_secrets` replaced by `mask`. Overlapping spans share one mask.

    Null texts, texts without secrets and all other columns are unchanged. Runtime is linear in the text length,
    regardless of the number of secrets.
    """
    scanned = _with_secrets(
        docs.select(
            *stash_columns(docs), F.isnull("text").alias("is_null"), text_or_empty()
        ),
        model,
        rules,
    )
    # Substring on a string scans from the start, so slice the gaps between secrets from a fixed-width UTF-32 copy.
    # Prepend a byte-order mark so the decoder does not consume a U+FEFF at the start of a gap.
    gap_sql = (
        "decode(concat(X'0000FEFF', substring(wide, 4 * {} + 1, {})), 'UTF-32')".format
    )
    masked = with_sequential_columns(
        scanned.withColumn("mask", F.lit(mask)),
        places="sort_array(transform(secrets, secret -> struct(secret.start AS start, secret.end AS end)))",
        reached=f"concat(array(0), {prefix_scan_sql('places.end', 'greatest({}, {})')})",
        masked=f"""CASE WHEN size(places) > 0 THEN transform(array(encode(text, 'UTF-32')), wide -> concat(
            array_join(transform(places, (place, i) -> if(place.start < reached[i], '',
                concat({gap_sql('reached[i]', '4 * (place.start - reached[i])')}, mask))), ''),
            {gap_sql('element_at(reached, -1)', 'length(wide)')}))[0]
            WHEN NOT is_null THEN text END""",
    )
    return restore_columns(masked, docs, text="masked")


def _with_secrets(
    df: DataFrame, model: RandomnessModel, rules: Sequence[SecretRule]
) -> DataFrame:
    random_rule = SecretRule(
        "random", f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{max(2, model.min_length)},}}"
    )
    span_columns = []
    for rank, rule in enumerate([*rules, random_rule]):

        def build_span(match: Column, index: Column) -> Column:
            value = (
                F.regexp_extract(match, rule.pattern, rule.group)
                if rule.group
                else match
            )
            is_secret = (
                model.bits(value) >= model.min_bits
                if rule is random_rule
                else F.length(value) >= rule.min_length
            )
            end = F.col("ends")[index]
            start = end - F.length(match if rule.whole_match else value)
            fields = {
                "start": start,
                "rank": F.lit(rank),
                "kind": F.lit(rule.kind),
                "end": end,
            }
            return F.when(
                is_secret,
                F.struct(*(field.alias(name) for name, field in fields.items())),
            )

        # Spark does not return match offsets, so derive them from the lengths of the matches and the gaps between them.
        span_columns.append(f"found_{rank}")
        df = with_sequential_columns(
            df,
            matches=F.regexp_extract_all("text", F.lit(rule.pattern), 0),
            gaps=F.when(F.size("matches") > 0, F.split("text", rule.pattern)),
            advances="transform(matches, (match, at) -> length(gaps[at]) + length(match))",
            ends=prefix_scan_sql("advances", "{} + {}"),
            **{span_columns[-1]: F.array_compact(F.transform("matches", build_span))},
        ).drop("matches", "gaps", "advances", "ends")
    sorted_spans = F.transform(
        F.sort_array(F.concat(*span_columns)), lambda secret: secret.dropFields("rank")
    )
    return with_sequential_columns(df, secrets=sorted_spans).drop(*span_columns)


def _transition_probabilities(counts: Counter, class_weight: float) -> list[float]:
    """Return the smoothed P(b | a) for all pairs of key characters, in row-major order."""
    probabilities = []
    for source_class in KEY_CLASSES:
        class_counts = [
            1 + sum(counts[a, b] for a in source_class for b in members)
            for members in KEY_CLASSES
        ]
        class_probs = {
            b: n / sum(class_counts) / len(members)
            for n, members in zip(class_counts, KEY_CLASSES)
            for b in members
        }
        for a in source_class:
            row_total = sum(counts[a, b] for b in KEY_CHARACTERS)
            bigram_weight = (
                (1 - class_weight) * row_total / (row_total + len(KEY_CHARACTERS))
            )
            probabilities += [
                bigram_weight * counts[a, b] / max(row_total, 1)
                + (1 - bigram_weight) * class_probs[b]
                for b in KEY_CHARACTERS
            ]
    return probabilities
