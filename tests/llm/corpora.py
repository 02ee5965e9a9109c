"""Small test corpora. All words, languages and sources are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "north": ["ka", "lo", "mi", "tu", "vä", "ssi", "nen", "ko"],
    "south": ["ra", "do", "ción", "el", "que", "mi", "ba", "os"],
    "east": ["да", "ко", "ст", "ни", "ев", "ра", "ль", "по"],
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "carried",
    "group",
    "lane",
    "node",
    "digest",
    "row_key",
    "others",
    "a.`b",
]


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply `num_edits` random edits to `text`, each replacing a word with zero to two words."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = generate_text(
            rng, rng.randint(len(words) == 1, 2)
        ).split()
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, blank and very long texts, duplicate ids and rows."""
    rng = random.Random(7)
    long_text = generate_text(rng, 60_000)
    typical_text = generate_text(rng, 80)
    rows = [
        (doc_id, generate_text(rng, rng.randint(5, 200), lang), lang, f"s{doc_id % 4}")
        for doc_id, lang in enumerate([*SYLLABLES] * 12, 100)
    ]
    return rows + [
        (1, None, "north", "s0"),
        (2, "", None, None),
        (3, " \t\n\v\f\r ", "south", "s1"),
        (4, long_text, "north", "s2"),
        (5, long_text, "north", None),
        (6, long_text[:-1] + "!", None, "s2"),
        (7, typical_text, "north", "s3"),
        (7, typical_text, "north", "s3"),
        (7, generate_text(rng, 30, "south"), "south", "S"),
        (None, typical_text, "north", "s3"),
        (None, None, None, None),
        (-(2**63), "Ka", "north", "é"),
        (2**63 - 1, "12 345 \x00 \U0001f600 \u00a0", "east", "s0"),
        (8, "ka" * 50_000, "north", "s1"),
    ]


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Create a documents DataFrame, null-padding short rows and filling `extra_columns` with "x"."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in extra_columns:
        table = table.append_column(name, pa.array(["x"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def tokenize_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()
