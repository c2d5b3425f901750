"""Helpers for building small test corpora. All words and texts are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba ce di fo gu ha je ki mo nu pa re si to vu wé zü".split()


def words(rng: Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def random_text(rng: Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(tokens)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, "doc_id long, text string", enumerate(texts)).coalesce(2)


def collect_by_id(df: DataFrame, column: str, key: str = "doc_id") -> list:
    """Collect a column's values into a list, ordered by ``key``."""
    return df.select(key, column).toArrow().sort_by(key)[column].to_pylist()
