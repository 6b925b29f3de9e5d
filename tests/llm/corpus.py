"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from foreshock.llm.tables import SCHEMAS

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé".split()

# Names that operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key row size score shard slot range weight count fingerprint component_id n_words kept target copies host path "
    "features label secrets point group others rank part _salt _fields0 a.b digest length opening cell marks keep_id "
    "n m bag form cuts output"
).split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate deterministic synthetic text with 12 sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 12]) for i in range(0, len(sentences), 12)
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    struct_type = DataType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, SCHEMAS["documents"], rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, duplicates, and one id with two texts."""
    return [
        (901, None, "en", "web"),
        (902, "", "en", "web"),
        (903, " \t\n\x0b\x0c\r", None, None),
        (904, generate_prose(904, 60_000), "en", "books"),
        (905, generate_prose(905, 80), "en", None),
        (905, generate_prose(905, 80), "en", None),
        (906, generate_prose(906, 70), None, "web"),
        (906, generate_prose(907, 70), None, "web"),
        (None, generate_prose(908, 90), "de", "web"),
        (None, None, None, None),
        (909, "Één woord 😀 İ ſ\x00\x1f", "nl", "Web"),
    ]


def recorded(corpus_dir: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()
    ]
