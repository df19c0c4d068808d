"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from boxsift.llm.tables import DOCUMENTS_SCHEMA
from tests.support import create_df

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ren", "sa", "po", "ni", "ve", "da"),
    "bb": ("sch", "üb", "ern", "ach", "zig", "wal", "eit", "ung", "kr", "of"),
    "cc": ("до", "ра", "ми", "ско", "ве", "ль", "ны", "пр", "ту", "жа"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t \r\n",
    "x",
    "12 34",
    "İstanbul ÄÖ ß",
    "日本語の文。😀",
    "a\x00b",
    "a b  c",
]

# Column names the operators use internally, for testing collisions with input columns.
INTERNAL_COLUMN_NAMES = (
    "row",
    "record",
    "id",
    "hub",
    "label",
    "key",
    "count",
    "rank",
    "origin",
    "ticket",
    "destination",
    "ends",
    "hash",
    "text_hash",
    "row_hash",
    "chunks",
    "lines",
    "size",
    "position",
    "chance",
    "run",
    "component",
    "kept",
    "a.b c",
)


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words) or 1)
        words[index : index + 1] = [
            f"new{rng.randrange(10**6)}" for _ in range(rng.choice((0, 1, 1, 2)))
        ]
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with three partitions, padding missing trailing columns with nulls."""
    return create_df(
        spark, [(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENTS_SCHEMA
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("mine") for name in INTERNAL_COLUMN_NAMES})


def are_conflicting_columns_preserved(result: DataFrame) -> bool:
    table = result.toArrow()
    return all(
        set(table[name].to_pylist()) == {"mine"} for name in INTERNAL_COLUMN_NAMES
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
