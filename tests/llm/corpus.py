"""Small synthetic corpora and plain Python reference implementations for testing the operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from basketry.session import create_local_df

# Syllables used to generate words in three synthetic languages.
SYLLABLES = {
    "aa": "th er on an ing ed st ou ea".split(),
    "bb": "sch ei ung ge zu ä keit pf ich".split(),
    "cc": "жи ра но ве ст ко ли да му".split(),
}

EDGE_CASE_TEXTS = [None, "", " ", "\n", "\t\r\n\v\f", "12 34", "a", "a b", "\x00"]
EDGE_CASE_TEXTS += ["İß ǅ e\u0301 \u00a0x\u2003 😀 漢字", "Σ ΟΔΟΣ."]


def generate_text(seed: object, n_words: int, language: str = "aa") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    extra_columns: str = "",
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame with ``doc_id, text`` and any extra columns."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_columns]))
    return create_local_df(spark, rows, schema).coalesce(partitions)


def label_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
