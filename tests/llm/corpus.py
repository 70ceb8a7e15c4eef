"""Small test corpora. All text in this module is synthetic."""

from __future__ import annotations

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sql_files import load_sql
from tests.comparison import data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two Words",
    "ÉCOLE İstanbul ǅ straße 東京 😀 no break wide\x00nul\x1fend\u0085",
    "\n\nedges \n",
    "same " * 130,
    "a" * 5000,
]

# Fragments whose token boundaries depend on the adjacent characters.
EDGE_CASE_CHARACTERS = [*" \n\t.,'!7aZé東😀\u00a0\u2003\u3000\x1f—"]
EDGE_CASE_CHARACTERS += ["  ", " the", "'s", "'ll", "<|endoftext|>"]

CLASHING_NAMES = """
    variant fingerprint digest first count group start end anchor spans lines tokens row score
    quality fold statistics word size block bucket shard slot place file document length ids
""".split()


def random_words(seed: int, count: int) -> list[str]:
    """Generate ``count`` random words. Duplicates are possible but rare."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_docs_df(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def read_input_table(name: str, scale: str = "sf0.01") -> pa.Table:
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet")


def run_reference_sql(query_name: str, **tables: pa.Table) -> pa.Table:
    """Run the named ``.sql`` file in DuckDB against the given tables."""
    with duckdb.connect() as conn:
        for table_name, table in tables.items():
            conn.register(table_name, table)
        return conn.sql(load_sql(query_name)).to_arrow_table()
