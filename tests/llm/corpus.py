"""Helpers for small test corpora. All text is synthetic."""

from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, sample_folder

SYLLABLES = "ba be bo da di do ka ke ku la li lo ma me mu na ni no ra re ru sa si ta te tu".split()


def random_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate a string of random words. Different seeds produce unrelated texts."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with random tokens."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents(spark: SparkSession, rows, *extra_columns: str) -> DataFrame:
    """Build a three-partition (doc_id, text) DataFrame, with extra columns to test name collisions."""
    docs = make_df(spark, "doc_id long, text string", list(rows)).repartition(3)
    return docs.withColumns({name: F.lit("extra") for name in extra_columns})


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{sample_folder(scale)}/{table}.parquet").to_pylist()


def query_sample_table(table: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over one sample table."""
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{sample_folder('sf0.01')}/{table}.parquet"
        ).create_view(table)
        return connection.sql(sql).to_arrow_table()
