"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, mask secrets and pack.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the `documents` and `benchmark` tables. All
stages but the last preserve their input columns, whatever their names, and empty input gives empty output. Texts are
never truncated. Duplicate rows are processed independently and identically, except in the deduplication stage.

When run as a script, this writes each stage's output under `--output`, followed by the padded `sequences` table used
for training. A rerun resumes after the last completed table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.llm.decontamination import drop_leaks
from shorelens.llm.near_duplicates import SimHash, drop_near_duplicates
from shorelens.llm.packing import (
    HarmonicPacking,
    pack_documents,
    rebuild_padded_sequences,
    unpack_sequences,
)
from shorelens.llm.quality import drop_low_quality, build_language_references
from shorelens.llm.queries import BYTE_VOCABULARY_FILE, read_table
from shorelens.llm.secret_scan import (
    generate_labelled_samples,
    mask_secrets,
    train_randomness_model,
)
from shorelens.llm.stages import run_stages
from shorelens.llm.tokenizer import load_encoder
from shorelens.session import build_session, new_scratch_path

PACKING = HarmonicPacking(capacity=1024)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive, or atypical of their language (or the corpus, if it has none)."""
    return drop_low_quality(docs, build_language_references(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, SimHash(shingle_words=3, max_distance=3))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping rows. If present, `n_chars` is recomputed (null for a null text)."""
    masked = mask_secrets(docs, train_randomness_model(generate_labelled_samples(docs)))
    return (
        masked.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and sequence positions. A null or empty text yields one end token."""
    return unpack_sequences(
        pack_documents(
            docs, load_encoder(spark, BYTE_VOCABULARY_FILE, end_id=0), PACKING
        )
    )


def join_pieces(spark: SparkSession, pieces: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids and padding."""
    return rebuild_padded_sequences(pieces, PACKING)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scans", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each reads the previous stage's Parquet output from shared scratch storage."""
    return run_stages(spark, STAGES, sf_dir, new_scratch_path(spark, "corpus"))[
        "packing"
    ]


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a shared folder that gets one table for each stage",
    )
    args = parser.parse_args()
    stages = [*STAGES, ("sequences", join_pieces)]
    for name, table in run_stages(
        build_session(), stages, args.data, args.output
    ).items():
        print(f"{name}: {table.count()} rows")


if __name__ == "__main__":
    main()
