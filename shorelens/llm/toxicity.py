"""Detect toxic passages as maximal scoring segments over per-word log-odds.

Words that are significantly more frequent in toxic texts score their log-odds; all other words get a small negative
score. A single pass then finds all maximal scoring segments, regardless of their position or the text's length. An
extreme value distribution gives each segment's surprisal (negative log p-value) for a clean text of that length, and
the total surprisal of the significant segments determines the toxicity probability.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shorelens.llm.batches import to_bytes_list, map_texts, build_struct_array
from shorelens.llm.expressions import bounded_sample, total
from shorelens.llm.segments import ExtremeValueLaw, find_maximal_segments
from shorelens.llm.words import (
    hash_rows,
    hash_words,
    plain_words,
    sliding_window_columns,
    split_texts,
)
from shorelens.operators.joins import lookup_join
from shorelens.session import checkpoint_to_parquet

# Cross-validation folds. The extreme value distribution and the probability calibration use out-of-fold scores.
NUM_FOLDS = 3
_SEGMENT_TYPE = pa.struct(
    [("first_word", pa.int64()), ("n_words", pa.int64()), ("log_odds", pa.float64())]
)
_SCAN_RESULT_SCHEMA = "struct<n_words long, segments array<struct<first_word long, n_words long, log_odds double>>>"
_SKETCH_SIZE, _SKETCH_WORDS = 5, 5


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Settings for training a model on at most `max_examples` labelled documents.

    The toxic share of the texts containing a word is smoothed with a Dirichlet prior of `prior_texts` pseudo-counts.
    The prior mean is the toxic share of the whole sample, or that of the other words with the same `stem_chars`-long
    prefix if those skew toxic, so rare variants of a toxic word are also scored. Words and stems need a log-likelihood
    ratio of at least `min_evidence` and log-odds of at least `min_log_odds`. There is no minimum frequency.
    """

    max_examples: int = 200_000
    prior_texts: float = 1.0
    stem_chars: int = 4
    min_evidence: float = 7.0
    min_log_odds: float = 1.0
    significance: float = 0.05


@dataclass(frozen=True)
class Lexicon:
    """Word scores, looked up in `words`, then by stem in `stems`, and defaulting to `background`."""

    words: dict[str, float]
    stems: dict[str, float]
    stem_chars: int
    background: float

    def scan(self) -> Column:
        """Return a struct column with each text's word count and all its maximal scoring segments."""
        known_words, known_stems = (
            pa.array(list(terms), pa.string()) for terms in (self.words, self.stems)
        )
        word_scores, stem_scores = (
            pa.array(list(terms.values()), pa.float64())
            for terms in (self.words, self.stems)
        )
        stem_chars = self.stem_chars
        background = self.background

        def scan_texts(texts: pa.Array) -> pa.Array:
            words, offsets = split_texts(texts, plain_words)
            words = pa.array(words, pa.binary()).cast(pa.string())
            by_word = word_scores.take(pc.index_in(words, known_words))
            by_stem = stem_scores.take(
                pc.index_in(pc.utf8_slice_codeunits(words, 0, stem_chars), known_stems)
            )
            scores = np.split(
                pc.coalesce(by_word, by_stem, background).to_numpy(), offsets[1:-1]
            )
            segments = pa.array(
                [_find_segments(text_scores) for text_scores in scores],
                pa.list_(_SEGMENT_TYPE),
            )
            return build_struct_array(n_words=np.diff(offsets), segments=segments)

        return map_texts(scan_texts, _SCAN_RESULT_SCHEMA)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier whose probability is `sigmoid(intercept + slope * log1p(surprise))`."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    significance: float
    intercept: float
    slope: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each input row's `score` from 0 to 1, `predicted` (1 if score >= 0.5) and significant `passages`.

        Scores depend only on the text, ignoring case and punctuation. Null or empty texts get the minimum score, as
        do texts with no scoring word, and long texts are not truncated. Among overlapping segments with equal sums
        the shortest is used; disjoint segments with equal sums are all used. Null and duplicate ids are passed
        through, other columns are ignored, and empty input returns no rows.
        """
        scanned = docs.select("doc_id", self.lexicon.scan().alias("scan"))
        score = 1 / (1 + F.exp(-self.intercept - self.slope * F.log1p("surprise")))
        return _with_passages(scanned, self.law, self.significance).select(
            "doc_id",
            score.alias("score"),
            (score >= 0.5).cast("int").alias("predicted"),
            "passages",
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents labelled 1 or 0 in `labels` (`doc_id`, `toxic`).

    Null labels and ids are skipped, and a document with conflicting labels is treated as toxic. Each group of exact or
    near duplicates has the weight of a single text. With no toxic examples, no text is predicted toxic.
    """
    examples = _build_training_examples(docs, labels, config.max_examples)
    *fold_lexicons, lexicon = _build_lexicons(examples, config)
    out_of_fold_scans = (
        examples.filter(F.col("fold") == fold).select(
            "doc_id", "toxic", "weight", fold_lexicon.scan().alias("scan")
        )
        for fold, fold_lexicon in enumerate(fold_lexicons)
    )
    scanned = checkpoint_to_parquet(reduce(DataFrame.union, out_of_fold_scans))

    max_score_sql = "coalesce(array_max(scan.segments.log_odds), 0)"
    distribution = ExtremeValueLaw.fit(
        *_collect_example_values(
            scanned.filter("toxic = 0"), "scan.n_words", max_score_sql, "weight"
        )
    )
    scored = _with_passages(scanned, distribution, config.significance)
    coefficients = _fit_logistic(
        *_collect_example_values(scored, "log1p(surprise)", "toxic", "weight")
    )
    return ToxicityModel(lexicon, distribution, config.significance, *coefficients)


def _find_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    positions = np.flatnonzero(scores > 0)
    if not len(positions):
        return []
    prefix_sums = np.cumsum(scores)[positions]
    return find_maximal_segments(
        zip(
            positions.tolist(),
            (prefix_sums - scores[positions]).tolist(),
            prefix_sums.tolist(),
        )
    )


def _with_passages(
    scanned: DataFrame, distribution: ExtremeValueLaw, significance: float
) -> DataFrame:
    """Add the significant `passages` and their total `surprise`, falling back to the top segment's if there is none."""
    segments = F.transform(
        "scan.segments",
        lambda seg: seg.withField(
            "surprise", distribution.surprise(seg["log_odds"], F.col("scan.n_words"))
        ),
    )
    passages = F.filter(
        segments, lambda seg: seg["surprise"] >= -math.log(significance)
    )
    surprise = F.greatest(
        total(passages["surprise"], "double"), F.array_max(segments["surprise"])
    )
    return scanned.withColumns({"passages": passages, "surprise": surprise})


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts and assign each a `weight` and a `fold`.

    Near duplicates, detected with MinHash, share one unit of weight and usually fall in the same fold.
    """

    def compute_minhash(text: bytes) -> list[int]:
        words = hash_words(plain_words(text) or [b""])
        shingles = hash_rows(
            sliding_window_columns(words, min(_SKETCH_WORDS, len(words)))
        )
        permuted = (
            shingles
            * (
                2 * np.arange(_SKETCH_SIZE, dtype=np.uint64) << np.uint64(20)
                | np.uint64(1)
            )[:, None]
        )
        return permuted.min(axis=1).view(np.int64).tolist()

    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled = bounded_sample(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), max_examples
    )
    sketches = map_texts(
        lambda texts: pa.array(
            [compute_minhash(text) for text in to_bytes_list(texts)]
        ),
        "array<long>",
    )
    texts = checkpoint_to_parquet(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .withColumn("sketch", sketches)
    )

    minhashes = texts.select("doc_id", F.explode("sketch").alias("mark"))
    bucket_sizes = lookup_join(minhashes, minhashes.groupBy("mark").count(), "mark")
    weights = checkpoint_to_parquet(
        bucket_sizes.groupBy("doc_id").agg(F.expr("1 / median(count) AS weight"))
    )
    return texts.join(F.broadcast(weights), "doc_id").withColumn(
        "fold", F.expr(f"pmod(hash(sketch[0]), {NUM_FOLDS})")
    )


def _build_lexicons(
    examples: DataFrame, config: ToxicityTrainingConfig
) -> list[Lexicon]:
    """Build one lexicon per held-out fold, followed by one from all examples. A word counts once per text."""

    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(set(plain_words(text))) for text in to_bytes_list(texts)],
            pa.list_(pa.binary()),
        )

    def out_of_fold_counts_sql(fold: int) -> str:
        sums = (
            f"sum(if(fold <> {fold} AND toxic = {label}, weight, 0))"
            for label in (1, 0)
        )
        return "struct({} AS fold, {} AS toxic, {} AS clean)".format(fold, *sums)

    words = examples.select(
        "fold",
        "toxic",
        "weight",
        map_texts(distinct_words, "array<binary>").alias("words"),
    )
    counts = checkpoint_to_parquet(
        words.withColumn("word", F.explode("words"))
        .groupBy(F.expr("string(word) AS term"))
        .agg(
            F.expr(
                f"array({', '.join(map(out_of_fold_counts_sql, range(NUM_FOLDS + 1)))}) AS counts"
            )
        )
    ).select(
        "term",
        F.left("term", F.lit(config.stem_chars)).alias("stem"),
        F.inline("counts"),
    )
    sums = {
        row.fold: row[1:]
        for row in counts.groupBy("fold").agg(F.sum("toxic"), F.sum("clean")).collect()
    }
    totals = [
        [1 + count for count in sums.get(fold, (0, 0))] for fold in range(NUM_FOLDS + 1)
    ]

    terms = checkpoint_to_parquet(
        _compute_term_scores(
            counts, F.lit([toxic / (toxic + clean) for toxic, clean in totals]), config
        )
    )
    lexicons = []
    for fold, (total_toxic, total_clean) in enumerate(totals):
        # The collect is bounded by the vocabulary of at most `max_examples` texts.
        rows = terms.filter(F.col("fold") == fold).collect()
        scored_words = [
            row for row in rows if row.log_odds is not None and not row.is_stem
        ]
        unscored_toxic_share = 1 - sum(row.toxic for row in scored_words) / total_toxic
        unscored_clean_share = 1 - sum(row.clean for row in scored_words) / total_clean
        # Pool all unscored words into one background term, whose log-odds must be negative for segments to end.
        background = min(math.log(unscored_toxic_share / unscored_clean_share), -1e-3)
        by_word = {
            row.term: background if row.log_odds is None else row.log_odds
            for row in rows
            if not row.is_stem
        }
        by_stem = {row.term: row.log_odds for row in rows if row.is_stem}
        lexicons.append(Lexicon(by_word, by_stem, config.stem_chars, background))
    return lexicons


def _compute_term_scores(
    counts: DataFrame, toxic_shares: Column, config: ToxicityTrainingConfig
) -> DataFrame:
    """Return the scoring stems and words per fold, plus the non-toxic words of those stems with null `log_odds`."""
    toxic = F.col("toxic")
    clean = F.col("clean")
    base_rate = toxic_shares[F.col("fold")]
    log_likelihood_ratio = sum(
        F.when(
            observed > 0, observed * F.log(observed / ((toxic + clean) * share))
        ).otherwise(0)
        for observed, share in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    skews_toxic = (toxic > base_rate * (toxic + clean)) & (
        log_likelihood_ratio >= config.min_evidence
    )

    def posterior(prior: Column) -> Column:
        return (toxic + config.prior_texts * prior) / (
            toxic + clean + config.prior_texts
        )

    def log_odds(share: Column) -> Column:
        log_odds_ratio = F.log(share / base_rate) - F.log((1 - share) / (1 - base_rate))
        return F.when(log_odds_ratio >= config.min_log_odds, log_odds_ratio).alias(
            "log_odds"
        )

    stems = checkpoint_to_parquet(
        counts.filter(~skews_toxic)
        .groupBy("fold", "stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("prior", posterior(base_rate))
        .filter(skews_toxic & log_odds(F.col("prior")).isNotNull())
    )
    words = (
        counts.join(stems.select("fold", "stem", "prior"), ["fold", "stem"], "left")
        .filter(skews_toxic | F.isnotnull("prior"))
        .select(
            "fold",
            "term",
            "toxic",
            "clean",
            log_odds(posterior(F.coalesce("prior", base_rate))),
        )
    )
    stem_terms = stems.select(
        "fold", "stem", "toxic", "clean", log_odds(F.col("prior"))
    )
    return words.withColumn("is_stem", F.lit(False)).union(
        stem_terms.withColumn("is_stem", F.lit(True))
    )


def _collect_example_values(df: DataFrame, *exprs: str) -> list[np.ndarray]:
    """Collect one array per SQL expression, with one value per example. Its size is bounded by `max_examples`."""
    table = (
        df.groupBy("doc_id")
        .agg(*(F.expr(f"double(max({expr}))") for expr in exprs))
        .toArrow()
    )
    return [column.to_numpy() for column in table.sort_by("doc_id").columns[1:]]


def _fit_logistic(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and a non-negative slope by Newton's method, with label smoothing as in Platt (1999)."""
    # Add a clean pseudo-example with zero surprisal so that, with no examples, the fit is defined and predicts < 0.5.
    values = np.append(values, 0)
    labels = np.append(labels, 0)
    weights = np.append(weights, 1)
    toxic_weight = weights @ labels
    clean_weight = weights @ (1 - labels)
    targets = np.where(
        labels == 1, (toxic_weight + 1) / (toxic_weight + 2), 1 / (clean_weight + 2)
    )
    features = np.stack([np.ones(len(values)), values])
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-coefficients @ features))
        hessian = (
            features * weights * probs * (1 - probs)
        ) @ features.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features @ (weights * (targets - probs)))
        coefficients += step / max(1, np.abs(step).max())
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)
