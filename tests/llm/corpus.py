"""Small test corpora and related helpers. All text here is synthetic."""

import os
import random
import re
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """amount bucket content count document entry frequent guess hash host ids kept key lane
    length n_tokens node order piece position positions rank row row_key score size source_key spans
    start target time weight""".split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu va we xi yo zu an er in on ul".split()


def generate_text(num_words: int, seed: int, syllables=_SYLLABLES) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r ", "en", "a"),
    (4, "one", "en", ""),
    (5, "naïve 😀 日本語 text\u00a0here\u3000 <|endoftext|>  it's\r\n\x00", None, "b"),
    (6, generate_text(40_000, 1), "en", "b"),
    (7, generate_text(60, 2), "en", None),
    (7, generate_text(60, 2), "en", None),
    (8, generate_text(70, 3), "en", "a"),
    (8, generate_text(80, 4), "en", "a"),
    (None, generate_text(60, 2), "en", "a"),
    (None, generate_text(90, 5), "en", "b"),
    (-9, "x" * 5000, "en", "b"),
]


def make_documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from strings or tuples; fields after ``text`` are optional."""
    tuples = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in tuples], DOCUMENTS
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add string columns whose names collide with those the operators use."""
    return docs.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def read_sample_rows(data_dir: str, name: str = "documents") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the documents table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return pa.table(connection.sql(query))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name: str = "byte_bpe_50k.json") -> Tokenizer:
    """Load the reference tokenizer that all token IDs are checked against."""
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Encode the full text in a single call to the reference tokenizer and return its IDs."""
    return library(name).encode(text or "", add_special_tokens=False).ids
