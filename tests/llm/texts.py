"""Synthetic text data and helpers for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "x",
    "It's  THEY'LL\n\n \n we've 'd 12 345.6 <|endoftext|> end  ",
    "no break  em 　wide \u0085next\x00nul \x1c\x1f",
    "İstanbul ǅ ß é 日本語のテキスト 😀👍🏽 مرحبا",
    "a" * 30_001,
    "ab " * 40_000,
]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return frame(spark, enumerate(texts), doc_id="bigint", text="string")


def prose(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced by random words."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = prose(rng, 1)
    return " ".join(words)


def reference_connected_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {i: {i} for i in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {i: min(component) for i, component in components.items()}
