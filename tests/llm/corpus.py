"""Small test corpora and helpers. All texts are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "  padded  words \n\n",
    "no break em　wide\x85next\x1cfile",
    "Ünïcödé İ ß ǭ 日本語のテキスト 🙂🙂 \U0001d518 \x00 end",
    "it's we'll 3.14, 1,000... a.b,c #*$%&|<>   \n x",
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate `num_words` random words, deterministically for a given seed."""
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add constant "mine" columns for `names` and for two names that require escaping."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in (*names, "a.b", "c`d"))
    )


def sorted_tuples(rows: Iterable[Iterable]) -> list[tuple]:
    """Convert rows to tuples and sort them by `repr`, which is null-safe."""
    return sorted(map(tuple, rows), key=repr)
