"""Small test corpora and reference implementations. All words and texts are synthetic."""

import os
import random
import zlib
from collections.abc import Hashable, Iterable, Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import make_df
from tollbook.schema import LONG, STRING, build_schema

DOCUMENT_SCHEMA = build_schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "node",
    "digest",
    "spans",
    "ids",
    "start",
    "length",
    "count",
    "position",
    "removed",
    "line",
    "component",
    "component_id",
    "n_lines",
    "guess",
    "lang_pred",
    "sequence",
    "item_id",
    "kept",
    "offset",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    " \t lead and trail \r\n",
    "?!...",
    "ÉCOLE İstanbul ß",
    "日本語のテキスト。😀 x",
    "it's  we'll  a b 　c\x00d \x85e",
    "a\n\n<|endoftext|> b <|endoftext|>.",
    "1,000.5 a.b;c: 'd'",
]


def make_corpus(
    spark: SparkSession, texts: Sequence[str | None], langs: Sequence[str | None] = ()
) -> DataFrame:
    """Build a multi-partition corpus with ids from 0, conflicting columns and one extra row with a null id."""
    rows = [
        {"doc_id": i, "text": text, "lang": langs[i] if langs else None}
        for i, text in enumerate(texts)
    ]
    return make_documents_df(spark, [*rows[::-1], {"text": texts[0]}] if texts else [])


def make_documents_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a documents DataFrame from ``rows`` and add the conflicting columns."""
    return make_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMNS}
    )


def generate_words(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate random words of two to eleven letters."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a single line of random words."""
    return " ".join(generate_words(seed, num_words))


def apply_random_edits(words: Sequence[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with random insertions, substitutions and deletions."""
    rng, edited = random.Random(seed), list(words)
    for word in generate_words(seed + 10**6, num_edits):
        position = rng.randrange(len(edited))
        edit_type = rng.randrange(3)
        edited[position : position + (edit_type > 0)] = [word] * (edit_type < 2)
    return edited


def reference_edit_distance(
    source: Sequence, target: Sequence, anywhere: bool = False
) -> int:
    """Compute edit distance by full dynamic programming; with ``anywhere``, to the closest substring of ``target``."""
    row = [0 if anywhere else j for j in range(len(target) + 1)]
    for i, source_token in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_token in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_token != target_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((components[src], components[dst]))
        if low != high:
            components = {
                node: low if component == high else component
                for node, component in components.items()
            }
    return components


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def reference_token_ids(text: str | None) -> list[int]:
    """Encode ``text`` in a single tokenizer call and append the EOS token id."""
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def unpack_token_ids(ids: bytes) -> list[int]:
    """Decode a binary value into a list of token ids."""
    return np.frombuffer(ids, "<u4").tolist()


def checksum(ids: Sequence[int]) -> int:
    """Return the CRC-32 of ``ids`` encoded as little-endian 32-bit integers."""
    return zlib.crc32(np.array(ids, "<u4").tobytes())
