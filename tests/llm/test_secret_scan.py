"""All keys and passwords in this file are fake test data."""

import hashlib
import math
import random
import re
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col

from basketry.llm.expressions import prefix_sums
from basketry.llm.queries import read_table
from basketry.session import create_local_df

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def find_pattern_matches(text: str | None) -> list[tuple[str, int, int]]:
    spans = (
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 700])
def test_prefix_sums_match_accumulate(spark, size):
    sums_df = create_local_df(
        spark, [(list(range(size)),)], "values array<int>"
    ).select(prefix_sums(col("values")))
    assert sums_df.first()[0] == list(accumulate(range(size), initial=0))
