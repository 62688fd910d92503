"""Small test corpora. All text is synthetic, including anything that resembles spam or personal data."""

import random
import re
from collections import Counter
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bordereau.llm.pretokens import TokenizerFile
from tests.support.compare import create_df

Row = tuple[int | None, str | None]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "version row key salt minimum fingerprint kept lines runs matches score n_words ids spans".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words joined \x00 by\x1fodd\x85spaces",
    "İstanbul ΟΔΟΣ Straße é ǅ 中文 😀😀 ½ Ⅷ",
    "It's THEY'LL ''s 12,345.67 a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "line\r\nline\r\n\r\nline\n\n| # * $ % & < >\n",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, num_words: int, per_line: int = 12) -> str:
    """Generate sentences from random syllables, one sentence per line."""
    syllables = "ka lo mi ne su ra te vo an er is ul dé öp".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line]).capitalize() + "."
        for start in range(0, num_words, per_line)
    )


def with_edge_case_rows(rows: list[Row], long_words: int = 60_000) -> list[Row]:
    """Return `rows` plus edge-case texts, a very long text, a duplicate row, and duplicate, extreme and null IDs."""
    rng = random.Random(99)
    (first_id, first_text), (_, second_text) = rows[:2]
    return [
        *rows,
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (9100, f"{generate_prose(rng, long_words)}\n{first_text}"),
        rows[1],
        (first_id, generate_prose(rng, 40)),
        (-(2**63), generate_prose(rng, 30)),
        (2**63 - 1, second_text),
        (None, first_text),
        (None, generate_prose(rng, 30)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: list[Row]) -> DataFrame:
    """Create a three-partition DataFrame with an all-null column and columns that collide with internal names."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS} | {
        "lang": lit(None).cast("string")
    }
    return (
        create_df(spark, "doc_id long, text string", rows)
        .withColumns(extra_columns)
        .repartition(3)
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def reference_encoder(
    tokenizer_file: TokenizerFile, encode_special_tokens: bool = False
) -> Callable[[str], list[int]]:
    """Return a function that encodes a full text with the tokenizer file's native library."""
    if tokenizer_file.name.endswith(".model"):
        return SentencePieceProcessor(model_proto=tokenizer_file.content).encode
    tokenizer = Tokenizer.from_buffer(tokenizer_file.content)
    tokenizer.encode_special_tokens = encode_special_tokens
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def reference_periodic_runs(
    words: list, min_words: int = 24, min_periods: int = 3
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every periodic run, by brute force over all periods and positions."""
    word_ids = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_periods + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        spans = np.column_stack(
            [boundaries[::2], boundaries[1::2] - boundaries[::2] + period]
        )
        for start, length in spans[
            spans[:, 1] >= max(min_words, min_periods * period)
        ].tolist():
            periods.setdefault((start, length), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def remove_runs(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return [word for index, word in enumerate(words) if index not in dropped_indices]
