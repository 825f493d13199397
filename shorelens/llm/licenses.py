"""Fuzzy matching of license text using diagonal voting, implemented entirely in Spark SQL.

Each word k-gram in a text is joined to its positions in the templates. A match votes for a diagonal: its position in
the text minus its position in the template. An exact copy of a template puts all votes on one diagonal, and each word
insertion or deletion shifts the remaining votes to an adjacent one. Each diagonal is therefore merged with its
neighbors into a band as wide as the allowed number of edits. Bands with enough votes are verified by computing the edit
distance between the template and nearby spans. Every span that meets the similarity threshold has such a band, so
spurious votes cost time but never cause false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.llm.expressions import (
    identity,
    let,
    text_or_empty,
    with_sequential_columns,
)
from shorelens.llm.license_templates import TEMPLATES, LicenseTemplate
from shorelens.operators.joins import lookup_join, bloom_semi_join, bloom_anti_join
from shorelens.session import checkpoint_to_parquet

_WORD_PATTERN = r"r'[0-9A-Za-z\x{80}-\x{10FFFF}]+'"
_WORDS_SQL = f"regexp_extract_all(lower(text), {_WORD_PATTERN}, 0)"
# A word substitution or deletion breaks k of a template's k-grams. An insertion breaks k - 1, but lengthens the span
# and so allows more edits.
_MIN_SHARED_GRAMS_SQL = """size(wording) - k + 1
    - int((1 - min_similarity) * size(wording) * greatest(k, (k - 1) / min_similarity) + 1e-9)"""


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 3,
) -> DataFrame:
    """Return one row per input row, with `n_words` and the license `matches` sorted by zero-based `first_word`.

    Each match also has a `template` index, `label`, `n_words` and `similarity`: 1 minus the word edit distance divided
    by the length of the span or template, whichever is longer. Words are case-insensitive runs of ASCII letters,
    digits and non-ASCII characters. When spans for one template start within twice its allowed edits of each other,
    only the most similar is kept; ties go to the span closest to the template's length, then the earliest. Matches for
    different templates may overlap.

    A null or empty text has no words or matches, and long texts are not truncated. Null and duplicate IDs are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    texts_df = docs.select(identity(), text_or_empty())
    templates_df = _build_template_table(docs.sparkSession, templates, gram_words)
    bands_df = checkpoint_to_parquet(
        _find_candidate_bands(
            _count_diagonal_votes(texts_df, templates_df), templates_df
        )
    )

    # Only shuffle texts that have a candidate band.
    candidate_keys_df = bands_df.select("identity")
    candidates_df = lookup_join(
        bloom_semi_join(texts_df, "identity", candidate_keys_df),
        bands_df,
        "identity",
        how="left",
    )
    unmatched_df = bloom_anti_join(texts_df, "identity", candidate_keys_df)
    return (
        _verify_candidates(candidates_df)
        .unionByName(
            unmatched_df.selectExpr(
                "identity", f"regexp_count(text, {_WORD_PATTERN}) AS n_words"
            ),
            allowMissingColumns=True,
        )
        .selectExpr(
            "identity.doc_id",
            "bigint(n_words) AS n_words",
            "coalesce(matches, array()) AS matches",
        )
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> DataFrame:
    """Build a DataFrame of the templates that contain words, with their matching thresholds.

    `max_edits` is the most edits a span can have and still match. `k` is the largest gram size for which a matching
    span must share a k-gram with the template, and `min_votes` is the minimum number it shares.
    """
    if (
        not templates
        or gram_words < 1
        or not all(0.5 < template.min_similarity <= 1 for template in templates)
    ):
        raise ValueError(
            "Need at least one template, gram_words >= 1 and 0.5 < min_similarity <= 1"
        )
    rows = [
        F.struct(
            *map(F.lit, (i, template.label, template.text, template.min_similarity))
        )
        for i, template in enumerate(templates)
    ]
    return (
        spark.range(1, numPartitions=1)
        .select(
            F.inline(F.array(*rows)).alias(
                "template", "label", "text", "min_similarity"
            )
        )
        .selectExpr(
            "* EXCEPT (text)",
            f"{_WORDS_SQL} AS wording",
            "int(size(wording) * (1 / min_similarity - 1) + 1e-9) AS max_edits",
            f"array_max(filter(sequence(1, {gram_words}), k -> {_MIN_SHARED_GRAMS_SQL} > 0)) AS k",
        )
        .filter("k > 0")
        .withColumn("min_votes", F.expr(_MIN_SHARED_GRAMS_SQL))
    )


def _count_diagonal_votes(texts_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Count matching k-grams per text, template and diagonal, and record their first and last positions."""
    gram_sizes = sorted(
        row.k for row in templates_df.select("k").distinct().collect()
    ) or [1]
    template_grams_df = templates_df.selectExpr(
        "*", "explode(sequence(0, size(wording) - k)) AS place"
    ).selectExpr(
        "template", "place", "xxhash64(k, slice(wording, place + 1, k)) AS gram"
    )
    shifted_words_sql = ", ".join(
        f"slice(words, {shift + 1}, size(words))" for shift in range(gram_sizes[-1])
    )
    hashes = [
        F.xxhash64(F.lit(k), *(F.col("next")[str(shift)] for shift in range(k)))
        for k in gram_sizes
    ]
    text_grams_df = (
        with_sequential_columns(texts_df, words=_WORDS_SQL)
        .selectExpr(
            "identity", f"posexplode(arrays_zip({shifted_words_sql})) AS (at, next)"
        )
        .select("identity", "at", F.explode(F.array(*hashes)).alias("gram"))
    )
    # The templates come from driver memory, which bounds the broadcast size.
    return (
        text_grams_df.join(F.broadcast(template_grams_df), "gram")
        .groupBy("identity", "template", F.expr("at - place AS diagonal"))
        .agg(
            F.count_distinct("at").alias("votes"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
    )


def _find_candidate_bands(votes_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Collect the `bands` with enough votes for each text that has any. A band is identified by its lowest diagonal."""
    (band_width,) = templates_df.selectExpr("coalesce(max(max_edits), 0)").first()
    band_window_sql = f"OVER (PARTITION BY identity, template ORDER BY diagonal RANGE BETWEEN CURRENT ROW AND {band_width} FOLLOWING)"
    return (
        votes_df.join(
            F.broadcast(templates_df.select("template", "max_edits", "min_votes")),
            "template",
        )
        .withColumn(
            "votes", F.expr(f"if(max_edits = 0, votes, sum(votes) {band_window_sql})")
        )
        .filter("votes >= min_votes")
        .join(F.broadcast(templates_df.drop("max_edits", "min_votes")), "template")
        .groupBy("identity")
        .agg(
            F.expr(
                "collect_list(struct(diagonal, template, label, wording, min_similarity, max_edits)) AS bands"
            )
        )
    )


def _verify_candidates(candidates_df: DataFrame) -> DataFrame:
    is_better_match_sql = """other.template = one.template AND abs(other.start - one.start) <= 2 * one.max_edits
                  AND other.span < one.span"""
    # Each diagonal yields one span, so all competing spans are within a few positions in the sorted array.
    neighbors_sql = (
        "slice(best, greatest(i + 1 - 4 * one.max_edits, 1), 8 * one.max_edits + 1)"
    )
    return with_sequential_columns(
        candidates_df,
        words=_WORDS_SQL,
        spans=F.transform("bands", _best_span),
        best="""sort_array(array_distinct(array_compact(transform(spans, (span, i) ->
            CASE WHEN 1 - span.unlike + 1e-9 >= bands[i].min_similarity THEN struct(
                bands[i].template AS template, span.start AS start, span AS span,
                bands[i].label AS label, bands[i].max_edits AS max_edits) END))))""",
        matches=f"""sort_array(transform(filter(best, (one, i) -> NOT exists({neighbors_sql}, other -> {is_better_match_sql})),
            one -> struct(bigint(one.start) AS first_word, one.template AS template, one.label AS label,
                bigint(one.span.size) AS n_words, 1 - one.span.unlike AS similarity)))""",
    ).selectExpr("identity", "size(words) AS n_words", "matches")


def _best_span(band: Column) -> Column:
    """Return the best span that can align along the band's diagonal, as (`unlike`, `misfit`, `start`, `size`).

    `unlike` is the normalized edit distance and `misfit` is the length difference from the template. Each word of
    offset between a span's ends and the diagonal costs one edit. The span exactly on the diagonal therefore bounds the
    search radius, and an exact match needs no further comparisons.
    """
    diagonal = band["diagonal"]
    max_edits = band["max_edits"]
    template_length = F.size(band["wording"])
    window_start = F.greatest(diagonal - max_edits, F.lit(0))
    window_end = F.least(diagonal + template_length + max_edits, F.size("words"))

    def encode_words(words: Column) -> Column:
        # Map each template word to its own character and all other words to one more, so edits are counted per word.
        code_points = F.transform(
            words,
            lambda word: F.lpad(
                F.hex(0x10000 + F.array_position(band["wording"], word)), 8, "0"
            ),
        )
        return F.decode(F.unhex(F.array_join(code_points, "")), "UTF-32")

    def search_window(encoded: Column) -> Column:
        def score_span(left_offset: Column | int, right_offset: Column | int) -> Column:
            start = F.greatest(diagonal + left_offset, window_start)
            size = (
                F.least(diagonal + template_length + right_offset, window_end) - start
            )
            edits = F.levenshtein(
                F.substring(encoded["window"], start - window_start + 1, size),
                encoded["wording"],
            )
            fields = dict(
                unlike=edits / F.greatest(size, template_length),
                misfit=F.abs(size - template_length),
                start=start,
                size=size,
            )
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        def search_within_radius(radius: Column) -> Column:
            def search_right_offsets(left_offset: Column) -> Column:
                right_offsets = F.sequence(
                    F.abs(left_offset) - radius, radius - F.abs(left_offset)
                )
                return F.array_min(
                    F.transform(
                        right_offsets,
                        lambda right_offset: score_span(left_offset, right_offset),
                    )
                )

            return F.array_min(
                F.transform(F.sequence(-radius, radius), search_right_offsets)
            )

        edit_bound = (
            template_length
            * (F.try_divide(F.lit(1), 1 - score_span(0, 0)["unlike"]) - 1)
            + 1e-9
        )
        return let(F.least(edit_bound, max_edits).cast("int"), search_within_radius)

    window = encode_words(
        F.slice(
            "words", window_start + 1, F.greatest(window_end - window_start, F.lit(0))
        )
    ).alias("window")
    return let(
        F.struct(window, encode_words(band["wording"]).alias("wording")), search_window
    )
