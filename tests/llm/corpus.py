"""Builders for small test corpora. All text is synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from meterline.llm.chunks import DEFAULT_TOKENIZER
from meterline.sources.frames import create_small_df
from tests.support import LARGE_DATA_CONF

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Force small inputs to be partitioned, shuffled and joined like production-scale data.
MULTI_PARTITION_SETTINGS = LARGE_DATA_CONF | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}

# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = """
    _slice component_id count draw epoch fingerprint fold host ids item kept key last length node
    n_tokens offset part path piece rank root row score signals size target toxic verdict version
""".split()

_SYLLABLES = ("ka", "lo", "mi", "ren", "sta", "tion", "vé", "wu", "zor", "ß")


def generate_prose(num_words: int, seed: int, most_syllables: int = 3) -> str:
    """Generate text with the stop words, word lengths and lexical diversity of ordinary prose."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "with"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, most_syllables)))

    return " ".join(generate_word() for _ in range(num_words))


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "  padded   and\n\n\n spaced \n",
    "no\xa0break\u2003em \u3000 \u2028 wide\x85 \u1680 spaces \x1c \x00 here",
    "ÉCOLE İstanbul 荷物 🙂🙂 e\u0301 it's we'LL 3.14",
    "a <|endoftext|> b<|endoftext|><|endoftext|>\n<|endoftext",
    "x" * 5000,
    "same line\nsame line\n \n \nsame line \nsame line",
    generate_prose(30_000, seed=1),
)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case text, a duplicate row and id, null ids and null sources."""
    rows = [
        (doc_id, text, f"s{doc_id % 3}") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        *[(100, generate_prose(60, seed=2), "s0")] * 2,
        (100, generate_prose(70, seed=3), "s1"),
        (None, generate_prose(80, seed=4), None),
        (None, generate_prose(90, seed=5), None),
        (None, None, None),
    ]


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    return create_small_df(spark, rows, schema).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those that the operators create."""
    return df.withColumns({name: lit("clash") for name in CLASHING_NAMES})


def to_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def split_into_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Compute connected components by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


def token_ids(text: str | None) -> list[int]:
    """Return reference token ids by encoding the whole text directly with the tokenizer."""
    return _tokenizer().encode(text or "", add_special_tokens=False).ids
