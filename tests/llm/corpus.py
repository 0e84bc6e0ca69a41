"""Small test corpora. All text, including the insults and junk, is synthetic."""

import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.tables import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es of or nt ea ti to it".split(),
    "bb": "sch ung ein keit ach ber zu pf lich heit ü ö ä ge ver tz".split(),
    "cc": "ción que ado ez ñ ll rr í ó ja ga bo mente ue as os".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ÉCOLE İstanbul ΟΔΟΣ é ́x 😀 日本語のテキスト",
    "no break em\x1cfile\x85next\x00nul",
    "it's <|endoftext|> x<|endoftext|>y 'll 1234",
    "a" * 3000,
    "# * $ % & | < >\n\nline\nline\n line\n \n ",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row key rank cell cells count place first draw label host bucket fingerprint leader copy score"
    " kept probability selected rate tokens start cut removed_spans shard slot position size"
    " sequence_id offset classes slots languages norm id band block a.b"
).split()


def prose(rng: random.Random, words: int, lang: str = "aa") -> str:
    """Generate random text with the given number of words."""
    syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(words)
    )
    return " ".join(map("".join, syllables))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [
        (*row, *(None,) * (4 - len(row)), row[1] and len(row[1]) or 0) for row in rows
    ]
    return create_literal_df(spark, padded_rows, DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for every name that could collide with an operator's own columns."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
