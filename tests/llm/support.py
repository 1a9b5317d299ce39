"""Test helpers and small corpora. All text defined here is synthetic."""

import base64
import os
import random
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from tokenizers import Tokenizer

from hailgrid.llm import queries
from hailgrid.llm.statements import get_sql_statement
from hailgrid.llm.word_splitter import SPLIT_PATTERN

# Column names that the operators also use, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "score words lines document fingerprint bytes path epoch epochs n_tokens token_ids lexicon "
    "label kept keep_id count listed_id block _key word_count"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\x0b\x0c",
    "a",
    "12 345.6 !!",
    "it's we're 'tis I'll don'T 'r 'l 've''s ' s\n's !'s 'rx 'llama",
    "two  spaces   three\ttab \n trailing  ",
    "no\u00a0break\u2003em\u0085next\x1cfile\u180e\u200b\ufeff\u2028line",
    "Ünï çödé İstanbul ΣΟΦΟΣ привет 你好，世界 हिन्दी ½ ٣ e\u0301 🚕👩‍💻",
    "\u0301",
    "nul\0 and \x7f and \ufffd",
    "before<|endoftext|> after  <|endoftext|><|endoftext|> <|endoftext",
    "a" * 20_001 + " " + "ab" * 3000 + "=" * 999 + " " * 500 + "x",
]


def generate_prose(
    seed, words=60, syllables=("ta", "ne", "ri", "so", "ul", "mek", "ion")
):
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(random_words).capitalize() + "."


def make_edge_case_rows():
    """Return (doc_id, text) rows with edge-case texts, a long text, a duplicate and extreme IDs."""
    long_text = generate_prose("long", words=30_000)
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, long_text, generate_prose(1), generate_prose(1)])
    )
    return [
        *rows,
        rows[-1],
        (-(2**63), generate_prose(2)),
        (2**63 - 1, generate_prose(3)),
        (None, generate_prose(4)),
    ]


def table(rows, **columns):
    """Build an Arrow `documents` table from (doc_id, text) pairs, adding `CONFLICTING_COLUMNS`."""
    nulls = [None] * len(rows)
    metadata_columns = {
        name: pa.array(columns.get(name, nulls), pa.string())
        for name in ("lang", "source")
    }
    return pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            **metadata_columns,
            "n_chars": pa.array(nulls, pa.int64()),
            **dict.fromkeys(
                CONFLICTING_COLUMNS, pa.array(["clash"] * len(rows), pa.string())
            ),
        }
    )


def create_documents_df(spark, rows, **columns):
    return spark.createDataFrame(table(rows, **columns)).repartition(3)


def read(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet"))


def read_texts(data_dir):
    docs = read(data_dir, "documents")
    return dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))


def run_statement(name, **tables):
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_name, rows in tables.items():
            connection.register(table_name, rows)
        return connection.sql(get_sql_statement(name)).to_arrow_table()


def sort_rows(rows):
    """Convert rows to tuples and sort them nulls first, matching `to_sorted_tuples`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


@cache
def library_tokenizer():
    return Tokenizer.from_file(queries.tokenizer_path(queries.TOKENIZER_FILE))


def reference_token_ids(text):
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


@cache
def rank_encoding(name=queries.RANK_FILE):
    lines = map(
        bytes.split, Path(queries.tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
