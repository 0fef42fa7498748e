"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": "ta ke mi no su ra lo pe an el is ur".split(),
    "bb": "sch ung keit ver ach ö zw ei ber lich ß ge".split(),
    "cc": "да не ко ли ст ра во мы ен ов ть ча".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "size",
    "digest",
    "node",
    "group",
    "row",
    "count",
    "start",
    "spans",
    "content",
    "kept",
    "score",
    "place",
    "weight",
    "block",
    "signal",
    "payload",
    "shard",
    "target",
    "n_words",
    "token_ids",
    "before",
)


def random_words(seed: int, count: int, lang: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def random_text(seed: int, count: int, lang: str = "aa") -> str:
    return " ".join(random_words(seed, count, lang))


def replace_words(text: str, *places: int, mark: str = "x") -> str:
    """Replace the word at each given index with ``mark`` followed by that index."""
    return " ".join(
        f"{mark}{i}" if i in places else word for i, word in enumerate(text.split(" "))
    )


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, blank and long texts, a duplicate row, an id with two texts, and null ids."""
    return [
        (9000, None, None, None),
        (9001, "", "aa", "web"),
        (9002, " \t\r\n ", "aa", None),
        (9003, "one", None, "web"),
        (9004, "naïve 😀 漢字\x00 ÄÖÜ tail\x0b\x0cend", "bb", "é"),
        (
            9005,
            "\n".join(random_text(9100 + line, 100) for line in range(120)),
            "aa",
            "books",
        ),
        (9006, random_text(9006, 70), "aa", "web"),
        (9006, random_text(9006, 70), "aa", "web"),
        (9007, random_text(9007, 70), "aa", "web"),
        (9007, random_text(9008, 70), "aa", "web"),
        (None, random_text(9007, 70), "aa", "web"),
        (None, random_text(9009, 70), "aa", "web"),
        (-5, None, "aa", "web"),
    ]
