"""Synthetic documents for the corpus tests. None of this text is real."""

from __future__ import annotations

import random
from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

# Edge cases for tokenizers and text splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "a",
    " leading and trailing  ",
    "tabs\t\tand\r\nbreaks \n \x0b\x0c end\n",
    "it's we're I'll he'd you've I'm don't 'rx 'v 'l ''s ' s 'S x.'t",
    "no\u00a0break \u00a0 \u2003em \u3000wide \x85next \x1cfile \u200bzero",
    "Привет, МИР! Ёж ΟΔΟΣ İstanbul STRAẞE ǅ",
    "e\u0301 combining \u0301alone =\u0338 한국어 \u1100\u1161 日本語のテキスト",
    "emoji 👩\u200d👩\u200d👧 🇩🇪 \U0001d54f \x00 nul \uffff",
    "1234567890 3.14 ½ ² ٣",
    "a<|endoftext|>b <|endoftext|> <|startoftext|>  <|endoftext <|ENDOFTEXT|>",
    "=" * 700 + " " * 300 + "ab" * 500 + "a" * 1001,
]

# Names that collide with the operators' temporary columns, plus some that need special quoting.
CLASHING_COLUMNS = (
    "row version rank at spans runs result number place _key_0 a.b x`y".split()
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with Zipf-like word frequencies, so that it compresses like natural language."""
    rng = random.Random(seed)
    return " ".join(
        _WORDS[int(len(_WORDS) ** rng.random()) - 1] for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from `(doc_id, text)` rows, adding a null `lang` column and all `CLASHING_COLUMNS`."""
    docs = make_df(spark, "doc_id bigint, text string", rows)
    extra_columns = [lit(name).alias(name) for name in CLASHING_COLUMNS]
    return docs.select("*", lit(None).cast("string").alias("lang"), *extra_columns)


def assert_columns_pass_through(df: DataFrame) -> None:
    row = df.first()
    assert [row[name] for name in ["lang", *CLASHING_COLUMNS]] == [
        None,
        *CLASHING_COLUMNS,
    ]


def _generate_words(n_words: int) -> list[str]:
    rng = random.Random(0)
    syllables = [
        consonant + vowel for consonant in ascii_lowercase[1::2] for vowel in "aeiou"
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


_WORDS = _generate_words(20_000)
