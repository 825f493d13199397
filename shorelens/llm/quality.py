"""Text quality filters that compare each document with reference distributions for its language, in pure Spark SQL.

Two histograms per document, one of character classes and one of the language's most frequent words, are compared with
the language's reference by Jensen-Shannon distance. The first detects symbol runs, all-caps text and numeric dumps; the
second detects menus, keyword lists and other text without function words. Two basic rules are applied first: minimum
length and maximum repetition.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shorelens.llm.expressions import (
    let,
    restore_columns,
    stash_columns,
    total,
    text_or_empty,
    with_sequential_columns,
)
from shorelens.operators.joins import lookup_join
from shorelens.session import checkpoint_to_parquet

CHARACTER_CLASSES = [
    "small letter",
    "white space",
    "capital",
    "digit",
    "punctuation",
    "other",
]
WINDOW_WORDS = 5
# Caps the corpus-wide reference vocabulary at the common words of roughly this many languages.
_MAX_POOLED_LANGUAGES = 32
_TRAILING_PUNCTUATION = ".,;:!?"
# Replaces all ASCII whitespace with spaces. Literal searches are several times faster than regular expressions.
_NORMALIZE_WHITESPACE_SQL = r"""if(contains(text, '\t') OR contains(text, '\r') OR contains(text, char(11)) OR contains(text, char(12)),
    regexp_replace(text, r'\s', ' '), replace(text, '\n', ' '))"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    Histograms of short texts are noisy, so the corresponding check is skipped below `min_chars_compared` or
    `min_words_compared`. Otherwise, the squared distance may exceed the squared threshold by `char_noise` or
    `word_noise` divided by the sample size.
    """

    min_words: int = 10
    max_repeated_percent: int = 20
    max_char_distance: float = 0.15
    char_noise: float = 20.0
    min_chars_compared: int = 200
    max_word_distance: float = 0.2
    word_noise: float = 4.5
    min_words_compared: int = 30


def build_language_references(
    docs: DataFrame, n_common_words: int = 16, prior_documents: float = 10
) -> DataFrame:
    """Build reference histograms for each `lang` from its non-empty texts, plus a corpus-wide row with a null `lang`.

    `char_shares` holds the lower medians across texts, which makes it robust to outliers. `word_shares` holds the
    relative frequencies of the `common` words by rank, with ties broken by code point, followed by one bucket for all
    other words. Words that occur only once are never common. In the corpus-wide reference, each rank covers the words
    that have that rank in their own language.

    Each language is shrunk towards the corpus-wide histograms with a prior weight of `prior_documents` texts. A
    language with few texts is therefore not compared only with itself, while a large one keeps its own histograms.
    """
    texts = docs.select(_language_column(docs), text_or_empty()).filter("text <> ''")
    # Rounding limits the number of distinct values, which keeps the exact median's aggregation state small.
    median_sql = (
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY round(classes[{}] / n_chars, 3))"
    )
    medians = [F.expr(median_sql.format(i)) for i in range(len(CHARACTER_CLASSES))]
    char_stats = (
        _with_char_class_counts(texts)
        .groupBy("lang")
        .agg(F.array(*medians).alias("chars"), F.expr("count(*) n_docs"))
    )
    word_counts = checkpoint_to_parquet(
        texts.selectExpr(
            "lang", f"explode(split(lower({_NORMALIZE_WHITESPACE_SQL}), ' ')) AS word"
        )
        .filter("word <> ''")
        .groupBy("lang", "word")
        .count()
    )
    top_words = (
        word_counts.withColumn(
            "word",
            F.regexp_extract(
                "word", rf"^([\p{{L}}\p{{M}}]++)[{_TRAILING_PUNCTUATION}]*+\z", 1
            ),
        )
        .filter("word <> ''")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
        .withColumn(
            "place",
            F.expr("row_number() OVER (PARTITION BY lang ORDER BY count DESC, word)"),
        )
        .filter(F.col("place") <= n_common_words)
        .groupBy("lang")
        .agg(F.expr("sort_array(collect_list(struct(place, word, count))) AS top"))
    )
    # Union and group instead of joining, because a join would not match rows with a null `lang`.
    partial_stats = [
        char_stats,
        top_words,
        word_counts.groupBy("lang").agg(F.sum("count").alias("n_words")),
    ]
    grouped_stats = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_stats
    ).groupBy("lang")
    language_stats = checkpoint_to_parquet(
        grouped_stats.agg(
            *(F.max(name).alias(name) for name in ("chars", "n_docs", "top", "n_words"))
        ).selectExpr(
            "*",
            f"transform(sequence(0, {n_common_words - 1}), at -> coalesce(get(top, at).count / n_words, 0)) AS ranked",
            "array_append(ranked, abs(aggregate(ranked, 1D, (rest, share) -> rest - share))) AS words",
        )
    )

    bin_counts = {"chars": len(CHARACTER_CLASSES), "words": n_common_words + 1}
    corpus_shares = {
        name: _weighted_median_shares(language_stats, name, n_bins)
        for name, n_bins in bin_counts.items()
    }
    weight = F.col("n_docs") / (F.col("n_docs") + prior_documents)
    smoothed_shares = [
        F.zip_with(name, priors, lambda share, prior: prior + weight * (share - prior))
        for name, priors in corpus_shares.items()
    ]
    words_by_rank = F.expr(
        f"transform(sequence(1, {n_common_words}), at -> nvl(filter(top, w -> w.place = at).word, array()))"
    )
    corpus_reference = _pool_top_words(language_stats, n_common_words).select(
        F.lit(None), words_by_rank, *corpus_shares.values()
    )
    language_references = language_stats.filter("lang IS NOT NULL").select(
        "lang", words_by_rank, *smoothed_shares
    )
    return checkpoint_to_parquet(
        language_references.union(corpus_reference).toDF(
            "lang", "common", "char_shares", "word_shares"
        )
    )


def evaluate_quality(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics, a `kept` flag and the rejection `reason`, if any, for each row of `docs`.

    Words are delimited by ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts the words covered by 5-grams that occur more than once. Null or empty text has no words and
    is rejected as too short; long text is not truncated. If `lang` is null, missing or has no reference, the
    corpus-wide reference is used. Values exactly at a threshold pass. Null and duplicate ids are preserved, extra
    columns are ignored, and empty input gives empty output.
    """
    return _apply_quality_rules(
        docs.select("doc_id", _language_column(docs), text_or_empty()),
        references,
        rules,
    ).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *(
            "base_failed",
            F.isnull("reason").alias("kept"),
            "char_distance",
            "word_distance",
            "reason",
        ),
    )


def drop_low_quality(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, unchanged."""
    df = docs.select(*stash_columns(docs), _language_column(docs), text_or_empty())
    return restore_columns(
        _apply_quality_rules(df, references, rules).filter("reason IS NULL"), docs
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two histograms of any scale, or null if either is empty."""

    def compute_distance(sums: Column) -> Column:
        def divergence_term(left_count: Column, right_count: Column) -> Column:
            p = F.try_divide(left_count, sums["one"])
            q = F.try_divide(right_count, sums["other"])
            return sum(
                F.when(prob == 0, 0.0).otherwise(prob * F.log2(2 * prob / (p + q)))
                for prob in (p, q)
            )

        return F.sqrt(
            F.abs(total(F.zip_with(left, right, divergence_term), "double")) / 2
        )

    sums = F.struct(
        total(left, "double").alias("one"), total(right, "double").alias("other")
    )
    return let(sums, compute_distance)


def _language_column(docs: DataFrame) -> Column:
    return (
        (F.col("lang") if "lang" in docs.columns else F.lit(None))
        .cast("string")
        .alias("lang")
    )


def _weighted_median_shares(
    language_stats: DataFrame, histogram_col: str, n_bins: int
) -> Column:
    """Return the per-bin median across languages, weighted by document count so that small languages cannot skew it."""
    medians = language_stats.selectExpr(
        *(f"percentile({histogram_col}[{i}], 0.5, n_docs)" for i in range(n_bins))
    ).first()
    return F.lit([median or 0.0 for median in medians])


def _pool_top_words(language_stats: DataFrame, n_common_words: int) -> DataFrame:
    """Merge the `top` words of all languages into one row, taking each word's rank from the language that uses it most."""
    words = (
        language_stats.select(F.inline("top"))
        .groupBy("word")
        .agg(F.expr("max(struct(count, place)) AS best"))
    )
    top_words = words.orderBy(F.desc("best.count"), "word").limit(
        _MAX_POOLED_LANGUAGES * n_common_words
    )
    return top_words.agg(
        F.expr("sort_array(collect_list(struct(best.place, word))) AS top")
    )


def _apply_quality_rules(
    df: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    def exceeds_threshold(
        distance_col: str, size: Column, min_size: int, threshold: float, noise: float
    ) -> Column:
        return (size >= min_size) & (
            F.col(distance_col) ** 2 > threshold**2 + F.try_divide(F.lit(noise), size)
        )

    n_words = F.col("n_words")
    n_chars = F.col("n_chars")
    is_too_short = n_words < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeated_percent * n_words
    is_char_outlier = exceeds_threshold(
        "char_distance",
        n_chars,
        rules.min_chars_compared,
        rules.max_char_distance,
        rules.char_noise,
    )
    is_word_outlier = exceeds_threshold(
        "word_distance",
        n_words,
        rules.min_words_compared,
        rules.max_word_distance,
        rules.word_noise,
    )
    pattern_sql = f"concat(' (', array_join(flatten(common), '|'), ')[{_TRAILING_PUNCTUATION}]*+(?= )')"
    corpus_reference = references.filter("lang IS NULL").drop("lang").first()
    fallback_columns = {
        name: F.coalesce(name, F.lit(value))
        for name, value in corpus_reference.asDict().items()
    }
    return with_sequential_columns(
        _with_quality_metrics(
            _with_char_class_counts(
                lookup_join(df, references, "lang", how="left").withColumns(
                    fallback_columns
                )
            )
        ),
        found=f"regexp_extract_all(concat(' ', lower(spaced), ' '), {pattern_sql}, 1)",
        # Counting a word by removing it from a joined string is much faster than comparing it with each array element.
        listed="concat('<', array_join(found, '><'), '>')",
        ranked="""transform(common, words -> aggregate(words, 0L, (sum, word) -> sum +
            (octet_length(listed) - octet_length(replace(listed, concat('<', word, '>')))) DIV (octet_length(word) + 2)
        ))""",
        word_counts=F.array_append("ranked", n_words - total(F.col("ranked"))),
        char_distance=jensen_shannon_distance(F.col("classes"), F.col("char_shares")),
        word_distance=jensen_shannon_distance(
            F.col("word_counts"), F.col("word_shares")
        ),
        reason=F.when(is_too_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(is_char_outlier, "odd_characters")
        .when(is_word_outlier, "odd_words"),
    ).withColumn("base_failed", is_too_short | is_repetitive)


def _with_quality_metrics(df: DataFrame) -> DataFrame:
    def combine_ngram_hashes(left: str, right: str, n: int) -> str:
        """Build SQL combining each `n`-gram hash with the hash of the words after it. The bit shift makes it order-sensitive."""
        return f"zip_with({left}, slice({right}, {n + 1}, size({right})), (a, b) -> a ^ shiftleft(b, {n}))"

    # A lambda disables codegen for its whole projection, so the distinct and the sort get separate projections.
    features = with_sequential_columns(
        df,
        words="array_remove(split(spaced, ' '), '')",
        n_words="bigint(size(words))",
        hashes="transform(words, word -> xxhash64(binary(word)))",
        twos=combine_ngram_hashes("hashes", "hashes", 1),
        fives=combine_ngram_hashes(
            combine_ngram_hashes("twos", "twos", 2), "hashes", 4
        ),
        windows=f"slice(fives, 1, greatest(size(fives) - {WINDOW_WORDS - 1}, 0))",
        # Most texts have no repeated n-grams, and `array_distinct` detects that faster than a sort.
        repeats="size(array_distinct(windows)) < size(windows)",
        numbered="if(repeats, transform(windows, (hash, at) -> named_struct('hash', hash, 'at', at)), array())",
        by_hash="sort_array(numbered)",
        repeated="""sort_array(
            filter(by_hash, (one, i) -> one.hash IN (get(by_hash, i - 1).hash, get(by_hash, i + 1).hash)).at)""",
        lines=r"filter(split(text, '\n'), line -> line RLIKE r'\S')",
    )
    covered_word_counts = F.expr(
        f"transform(repeated, (at, i) -> least({WINDOW_WORDS}, get(repeated, i + 1) - at))"
    )
    return features.select(
        *df.columns,
        "n_words",
        F.expr("bigint(n_chars - classes[1]) AS word_chars"),
        F.expr(
            "bigint(length(regexp_replace(others, '[^#*$%&|<>]+', ''))) AS n_symbols"
        ),
        F.expr("bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines"),
        total(covered_word_counts).alias("n_repeat_words"),
    )


def _with_char_class_counts(df: DataFrame) -> DataFrame:
    """Add `classes` (counts of `CHARACTER_CLASSES`), `n_chars`, `spaced` (normalised text) and `others` (unclassified characters).

    Classes are stripped one at a time, largest first, so later passes scan less text. Caseless letters count as
    lowercase.
    """
    return with_sequential_columns(
        df,
        spaced=_NORMALIZE_WHITESPACE_SQL,
        rest=r"regexp_replace(regexp_replace(spaced, '[a-z ß-öø-ÿ]+', ''), r'[\p{Ll}\p{Lo}\p{Lm}\p{M}]+', '')",
        no_letters=r"regexp_replace(rest, r'\p{L}+', '')",
        signs=r"regexp_replace(no_letters, r'\p{N}+', '')",
        others=r"regexp_replace(signs, r'[.,\p{P}&&[^!#%&*/@\\_]]+', '')",
        n_spaces="octet_length(spaced) - octet_length(replace(spaced, ' ', ''))",
        n_chars="length(text)",
        classes="""array(
            n_chars - length(rest) - n_spaces, n_spaces, length(rest) - length(no_letters),
            length(no_letters) - length(signs), length(signs) - length(others), length(others))""",
    ).drop("rest", "no_letters", "signs", "n_spaces")
