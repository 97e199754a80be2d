"""Small test corpora and helpers. All texts defined here, even malformed ones, are synthetic."""

import os
import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from spokeline.llm.queries import BYTE_MODEL, PIECE_MODEL, SCHEMAS, read_reference_sql
from spokeline.llm.vocabulary import resolve_tokenizer_path
from spokeline.runtime import create_small_df

PIECES = resolve_tokenizer_path(PIECE_MODEL)
BYTE_PAIRS = resolve_tokenizer_path(BYTE_MODEL)

# Names that the operators use for output or temporary columns.
COLLIDING_COLUMNS = (
    *(
        "kept",
        "score",
        "leaks",
        "n_words",
        "n_tokens",
        "component_id",
        "verdict",
        "host",
    ),
    *(
        "row",
        "block",
        "digest",
        "node",
        "group",
        "label",
        "ids",
        "shard",
        "size",
        "_salt",
        "a.b",
    ),
)

_SYLLABLES = [a + b for a in "bdfgklmnprstv" for b in "aeiou"]


def random_words(seed, count):
    """Return `count` synthetic words, most of them rare."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_sentence(seed, count):
    return " ".join(random_words(seed, count))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "  Two  words\n\n\n",
    "Cœur ÉLAN ß İ 東京 🚲 no\u00a0break wide\u3000space e\u0301 \x00 \x1f",
    "<s> </s> <unk> <0x41> ▁under▁score a\n\n<|endoftext|> b",
    "it's 12345, isn't it?\r\nYes;\r\n" + " " * 40 + "indented",
    "x" * 30_000,
    random_sentence(0, 30_000),
]

# Every edge-case text, then a duplicate row, a duplicate id with different text, and a null id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (8, EDGE_CASE_TEXTS[8]),
    (4, random_sentence(1, 30)),
    (None, random_sentence(2, 30)),
]


def reference_split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark, rows):
    """Create a DataFrame from `(doc_id, text)` rows and add all `COLLIDING_COLUMNS`."""
    return with_colliding_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    )


def with_colliding_columns(df):
    return df.withColumns({name: F.lit("theirs") for name in COLLIDING_COLUMNS})


def assert_extra_columns_preserved(result, *output_columns):
    """Assert that names are unique and colliding columns are unchanged, except `output_columns`."""
    assert len(result.column_names) == len(set(result.column_names))
    for name in set(COLLIDING_COLUMNS) - set(output_columns):
        assert set(result[name].to_pylist()) == {"theirs"}


def to_sorted_tuples(table, *columns):
    """Return the selected columns of an Arrow table as row tuples, in a null-safe sort order."""
    return sort_rows(zip(*table.select(columns).to_pydict().values()))


def sort_rows(rows):
    return sorted(rows, key=repr)


def get_test_data_dir(scale="sf0.01"):
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def read_test_table(name, scale="sf0.01"):
    return pq.read_table(f"{get_test_data_dir(scale)}/{name}.parquet")


def run_reference_sql(name, scale="sf0.01"):
    """Run a query's reference SQL on the test tables in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{get_test_data_dir(scale)}/{table}.parquet'"
            )
        return connection.sql(read_reference_sql(name)).to_arrow_table()
