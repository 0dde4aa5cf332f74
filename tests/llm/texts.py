"""Synthetic documents and helpers for testing the corpus operators."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.session import create_small_df

SYLLABLES = {
    "aa": ["ta", "re", "ing", "on", "sh", "ble", "the", "ly", "wh", "nd"],
    "bb": ["ge", "keit", "ö", "sch", "ver", "ung", "ß", "pf", "zu", "lich"],
    "cc": ["eau", "é", "oi", "que", "ç", "vi", "aux", "è", "ier", "ment"],
    "dd": ["ко", "ни", "ст", "ра", "ов", "ли", "за", "пе", "ту", "мы"],
}
# Edge-case inputs that every operator must handle without failing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\x0b\r",
    "x",
    "12 34",
    "\x00",
    "a\u00a0b \u2003c",
    "😀 É",
]
# Names that could collide with an operator's internal columns.
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "text_hash",
    "row",
    "rows",
    "record",
    "probes",
    "count",
    "draw",
    "a.b c",
]


def generate_prose(seed: object, num_words: int, lang: str = "aa") -> str:
    """Generate sentences of synthetic words, deterministically for the given arguments."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    separators = rng.choices([" ", ". ", ".\n"], [20, 2, 1], k=num_words)
    return "".join(map(str.__add__, words, separators)).rstrip(". \n") + "."


def replace_random_words(text: str, num_replacements: int, seed: object) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text with new tokens."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    """Split the text on ASCII whitespace into UTF-8 tokens, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``; IDs default to 0, 1, 2, ..."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names could collide with an operator's, all set to the literal ``mine``."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, *output_columns]}
    )


def assert_extra_columns_preserved(result: DataFrame) -> None:
    """Assert that the default columns from ``with_conflicting_columns`` appear once, unchanged."""
    assert len(set(result.columns)) == len(result.columns)
    assert {
        row[name] for row in result.collect() for name in CONFLICTING_COLUMN_NAMES
    } == {"mine"}
