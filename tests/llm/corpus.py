"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from wickwork.llm.tokens import default_tokenizer_path

DOCUMENTS_SCHEMA = "doc_id long, text string"
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
}

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = """
    row key node size quality copies spans tails position _range ids length start
    cuts order failed text_hash stretch items count
""".split()

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa".split()


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    existing_cols = docs.columns
    return docs.withColumns(
        {
            name: lit("theirs")
            for name in CONFLICTING_COLUMNS
            if name not in existing_cols
        }
    )


def write_tables(spark, output_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        df = with_conflicting_columns(
            make_df(spark, rows_by_table.get(name, []), schema)
        )
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and very long texts, unusual Unicode, and duplicate rows/IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, "one"),
        (9005, "ÉCOLE 😀 ΟΔΟΣ J̌ é a b ́x\x1cy It's <|endoftext|> fine?!"),
        (9006, random_text(random.Random(0), 60_000)),
        (9007, "this row comes twice"),
        (9007, "this row comes twice"),
        (9008, "one id with a first text"),
        (9008, "and with quite another"),
        (None, "a row without an id"),
        (None, None),
        (-5, "a negative id"),
    ]


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def reference_token_ids(
    text: str | None, end_id: int, path: str | None = None
) -> bytes:
    """Tokenize the full text directly and return its IDs plus `end_id` as little-endian uint32."""
    token_ids = (
        _tokenizer(path or default_tokenizer_path())
        .encode(text or "", add_special_tokens=False)
        .ids
    )
    return np.array([*token_ids, end_id], "<u4").tobytes()
