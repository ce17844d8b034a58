"""Small synthetic test corpora, with words generated from random syllables."""

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm.batches import arrow_schema
from kerbstone.llm.tables import SCHEMAS
from kerbstone.session import create_local_df
from kerbstone.sources.tables import table_path

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly wh sh".split(),
    "de": "sch ung ein ver keit lich pf tz ü ö ä ge ach zu".split(),
    "fr": "eau oi ou é è ç aux ier elle que ment tre".split(),
}
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """
    key row rows shard spans kept score fingerprint group count n_tokens label host ids first
    similarity item_id language terms found part start
""".split()


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate seeded random text with very few repeated words."""
    rng = random.Random(seed)
    lengths = rng.choices(range(2, 5), k=num_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=length)) for length in lengths
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null or duplicate ids and null, empty, blank, duplicate, repetitive or long texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, generate_text(5, 120)),
        (5, generate_text(5, 120)),
        (5, generate_text(6, 90)),
        (None, generate_text(7, 100)),
        (None, generate_text(8, 100)),
        (None, None),
        (-9, "Ünï ÇODE wörd 日本語 🙂\x00 ß " * 30),
        (10, "a" * 3000),
        (2**62, generate_text(9, 90_000)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (id, text) rows, adding columns with conflicting names."""
    default_columns = {
        "lang": F.lit("en"),
        "source": F.lit(None).cast("string"),
        "n_chars": F.lit(0),
    }
    extra_columns = {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, "odd.name")}
    df = create_local_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return df.withColumns(default_columns | extra_columns)


def write_corpus(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write the corpus tables to a data directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), arrow_schema(schema))
        pq.write_table(table, table_path(data_dir, name))
    return str(data_dir)


def connect_corpus(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each corpus table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    """Assert that a filter returns its input columns and leaves the extra ones unchanged."""
    assert result.columns == docs.columns
    assert [
        list(row) for row in result.select(CONFLICTING_COLUMNS).distinct().collect()
    ] == [CONFLICTING_COLUMNS]
