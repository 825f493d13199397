"""Small test corpora. All texts, including the credentials they contain, are synthetic."""

import os
import random
import zlib
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from shorelens.llm.sql import load_sql

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}
# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = """
    words identity fingerprint component secrets matches reason kept count size first start length offset ids score
    scores scan toxic weight fold mask found classes common leaks item_id aside_0 n_words a.b back`tick
    code error label_error _label carried vector cell total n deviation whitened new both decoded
""".split()

_FUNCTION_WORDS = "the of and to in a is that it was for on with as by this".split()
_SYLLABLES = "ba co de fi gu han jel kor lim mon nu pra ros sti tor ven".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate deterministic sentences from function words and pseudowords."""
    rng, words = random.Random(seed), []
    for position in range(n_words):
        is_function_word = rng.random() < 0.35
        word = (
            rng.choice(_FUNCTION_WORDS)
            if is_function_word
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        words.append(
            {0: word.capitalize(), 5: f"{word},", 11: f"{word}."}.get(
                position % 12, word
            )
        )
    return " ".join(words)


BENCHMARK_ITEM = generate_prose(900, 30)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "two WORDS",
    "a\x00b \x1c c\u0085d\u00a0e \u2003 f\u00a0 \n\n g\u3000\nh \u2028",
    "Ünï ÉCOLE İstanbul STRASSE straße ΣΊΣΥΦΟΣ e\u0301 \u0301x 漢字かな 🚤🚤, it's 'll 12,345.6 <|endoftext|> end.\n",
    "same line\nsame line\n \n \nsame line\r\nother\nsame line",
    "x" * 5000,
    "ha " * 400,
    f'🚤 Token = "{"0a1b2c3d" * 4}" AKIA{"Q7" * 8} CC BY-SA; cc by cc by. ALL rights\nreserved # $ <>',
]


def make_edge_case_documents() -> list[dict]:
    """Build documents with normal, edge-case, very long and duplicate texts, and null, duplicate and boundary IDs."""
    texts = [
        generate_prose(seed, 40 + 7 * seed) for seed in range(30)
    ] + EDGE_CASE_TEXTS
    texts += [
        f"{generate_prose(50, 30_000)} {BENCHMARK_ITEM} All rights reserved.",
        texts[29],
        f"{texts[29]} more",
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en", "source": "web"}
        for doc_id, text in enumerate(texts)
    ]
    id_edge_cases = [(None, 60), (None, 61), (5, 62), (-(2**63), 63), (2**63 - 1, 64)]
    return [
        *rows,
        rows[3],
        rows[3],
        *(
            {"doc_id": doc_id, "text": generate_prose(seed, 50)}
            for doc_id, seed in id_edge_cases
        ),
    ]


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    """Write each table as two Parquet files, adding any `CONFLICTING_COLUMNS` not already in its schema."""
    for name, schema in SCHEMAS.items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(2):
            table = pa.Table.from_pylist(tables.get(name, [])[part::2], schema)
            for column in (
                column for column in CONFLICTING_COLUMNS if column not in schema.names
            ):
                table = table.append_column(
                    column, pa.array([column] * len(table), pa.string())
                )
            pq.write_table(table, folder / f"{name}.parquet" / f"{part}.parquet")
    return str(folder)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of English documents with sequential IDs starting at 0."""
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en"}
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS["documents"]))


def fold(doc_id: int | None) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5


def read_document_texts(folder: str) -> list[tuple[int | None, str]]:
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return [(row["doc_id"], row["text"] or "") for row in table.to_pylist()]


def run_reference_sql(folder: str, query_name: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.register(
            "documents",
            pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]),
        )
        return pa.table(connection.sql(load_sql(query_name))).to_pylist()


def read_vocabulary(file: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")


@cache
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_str(read_vocabulary(file))


def reference_token_ids(file: str, text: str) -> list[int]:
    return _tokenizer(file).encode(text, add_special_tokens=False).ids
