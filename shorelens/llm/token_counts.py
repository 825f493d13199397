"""Compute exact token totals, quantiles and truncation losses from a histogram of document lengths.

The corpus is tokenized once. A corpus of T tokens has at most sqrt(2T) + 1 distinct lengths, and all later queries use
their suffix sums without rescanning the documents.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.llm.batches import WorkerSingleton, map_texts
from shorelens.llm.tokenizer import Encoder
from shorelens.operators.ordering import KeyedOrdering, sum_before
from shorelens.session import checkpoint_to_parquet

_LONGEST_FIRST = KeyedOrdering(keys=["corpus"], order=["shortness"])


def length_histogram(docs: DataFrame, encoder: WorkerSingleton[Encoder]) -> DataFrame:
    """Count documents (`n_docs`) by `length` in tokens.

    All rows are counted, including duplicates, and only `text` is read. Null or empty texts have only the encoder's
    EOS token, long texts are not truncated, and empty input returns no rows.
    """
    length = map_texts(
        lambda texts: pa.array(np.diff(encoder.get().encode(texts)[1])), "long"
    )
    return (
        docs.select(length.alias("length"))
        .groupBy("length")
        .agg(F.count("*").alias("n_docs"))
    )


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add truncation statistics to each histogram row, treating its `length` as the context limit.

    `longer_docs` documents exceed the limit and contain `longer_tokens` tokens. `truncated_tokens` is how many of the
    corpus's `total_tokens` remain after truncation; each extra token of context retains `longer_docs` more, up to the
    next length. `quantile` is the fraction of `total_docs` within the limit.
    """
    histogram = checkpoint_to_parquet(histogram)
    total_docs, total_tokens = histogram.selectExpr(
        "sum(n_docs)", "sum(n_docs * length)"
    ).first()
    sliced = _LONGEST_FIRST.slice(
        histogram.selectExpr("*", "0 AS corpus", "-length AS shortness")
    )
    suffix_sums = _LONGEST_FIRST.accumulate(
        sliced,
        longer_docs=sum_before("n_docs"),
        longer_tokens=sum_before("n_docs * length"),
    )
    return suffix_sums.selectExpr(
        "length",
        "n_docs",
        "longer_docs",
        "longer_tokens",
        f"{total_docs or 0}L AS total_docs",
        f"{total_tokens or 0}L AS total_tokens",
        "total_tokens - longer_tokens + longer_docs * length AS truncated_tokens",
        "(total_docs - longer_docs) / total_docs AS quantile",
    )


def truncated_totals(suffix_sums: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each `context_limit`, count the documents truncated and the tokens retained and lost.

    An empty histogram returns no rows.
    """
    # The inclusive suffix sums at the shortest length above the limit cover exactly the truncated documents.
    over_limit_sql = "struct(longer_docs + n_docs AS docs, longer_tokens + n_docs * length AS tokens)"
    return (
        suffix_sums.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy("context_limit", "total_tokens")
        .agg(
            F.expr(
                f"min_by({over_limit_sql}, length) FILTER (WHERE length > context_limit) AS cut"
            )
        )
        .selectExpr(
            "context_limit",
            "coalesce(cut.docs, 0) AS cut_docs",
            "coalesce(cut.tokens - cut.docs * context_limit, 0) AS lost_tokens",
            "total_tokens - lost_tokens AS truncated_tokens",
        )
    )


def length_quantiles(
    suffix_sums: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability (`share`), return the smallest `length` that covers at least that fraction of documents.

    Empty input returns no rows.
    """
    exploded = suffix_sums.withColumn(
        "share", F.explode(F.lit(list(probabilities)).cast("array<double>"))
    )
    return (
        exploded.filter("quantile >= share")
        .groupBy("share")
        .agg(F.min("length").alias("length"))
    )
