"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence
from functools import cache

import numpy as np
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.tokenizing import ID_TYPE, vocabulary_path
from tests.building import create_df

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en es or nt ea ti st ou ly".split(),
    "south": "ción ñ as os ja que ez rr do ga ll ue ie mi ado bo ci ra ta co".split(),
    "east": "ст но ен то на ов ни ра во ко ро по ли ка пр ер ал ть ос ол".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row id_order text_hash digest is_repeat seen fingerprint component component_id bucket line removed match"
    " n_words kept start length piece ids shard sections predicted"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "?!",
    "one",
    "two words",
    "nul\x00byte 😀 naïve café\r\nÉcole 漢字、かな。",
]


def generate_text(
    seed: int | str, n_words: int, language: str = "north", line_words: int = 0
) -> str:
    """Generate mostly unique words with occasional punctuation, ``line_words`` per line if specified."""
    rng = random.Random(f"{seed}/{language}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        + rng.choice(["", "", "", "", "", ",", "."])
        for _ in range(n_words)
    ]
    step = line_words or max(n_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows (IDs from 900) with null, empty and very long texts, a null ID, a duplicate row and a reused ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 900),
        (920, generate_text("long", 30_000, line_words=10_000)),
        (None, generate_text("no id", 70)),
        *[(921, generate_text("twice", 70))] * 2,
        (922, generate_text("one text", 70)),
        (922, generate_text("another", 70)),
    ]


def documents(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: str = "doc_id LONG, text STRING",
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows`` and add all ``CONFLICTING_COLUMNS``."""
    return (
        create_df(spark, rows, schema)
        .coalesce(3)
        .withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})
    )


def find_connected_components[Node: Hashable](
    nodes: Iterable[Node], edges: Iterable[tuple[Node, Node]]
) -> dict[Node, frozenset[Node]]:
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(vocabulary_path(name))


def token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, ID_TYPE).tolist()
