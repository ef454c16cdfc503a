"""Helpers for building small corpus tables. All text here and in the tests is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelwise.sources import tables
from tests.support import assert_same_rows, rows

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
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "It's we'RE  'll 'S don't\n\n\n  x \n",
    "a\u00a0 b\u2003 c\u3000  d\u0085 e\u200b f\x1c g\u2028 \u2028 ",
    "cafe\u0301 CAFÉ \u0301x İstanbul ΟΔΟΣ ß \u212b",
    "<|endoftext|> a<|startoftext|>b \n <|endoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "日本語 のテキスト \U0001f3ac\U0001f3ac ١٢٣ 12345 \x00\x01 \ufffd",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa ............... !!!!!",
    " " * 3000 + "x" * 5001,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words that rarely repeat within a text or across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def make_texts_df(spark, records) -> DataFrame:
    return tables.create_local_df(spark, records, "doc_id long, text string")


def make_documents_df(spark, records) -> DataFrame:
    return tables.create_local_df(
        spark, records, "doc_id long, text string, source string"
    )


def make_edge_case_rows() -> list[tuple]:
    """Build (doc_id, text) rows with edge-case and very long texts, null/extreme/duplicate IDs and duplicate rows."""
    id_cases = [
        (None, "no id"),
        (None, "no id"),
        (None, None),
        (-(2**63), "least"),
        (2**63 - 1, "most"),
        (4, "same id"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *id_cases,
        (100, generate_text(1, 60_000)),
        (101, generate_text(2, 80)),
        (101, generate_text(2, 80)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = (
        "row key tag vertex root lot label size start order bucket target taken spans source_size quotas n_bytes "
        "n_tokens pre_token frequency ids n_shingles component_id kept score predicted words lines line host path "
        "rule verdict n_words removed_lines content matches licence digest original shard block rank a.b"
    )
    return df.select("*", *(lit(f"own {name}").alias(name) for name in names.split()))


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(tables.path(data_dir, name)).to_pylist()


def write_tables(folder: str, **rows_by_table: list[tuple]) -> str:
    """Write the corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(pa.Table.from_pylist(records, schema), tables.path(folder, name))
    return folder


def assert_leading_columns_match_sql(
    result: DataFrame, sql: str, data_dir: str
) -> None:
    """Assert that the result's leading columns match the DuckDB query's column names, types and rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(tables.path(data_dir, name)).create_view(name)
    expected = connection.sql(sql)
    types = [
        {"INTEGER": "int", "VARCHAR": "string"}.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert result.dtypes[: len(types)] == list(zip(expected.columns, types))
    assert_same_rows(rows(result.select(*expected.columns)), expected.fetchall())
