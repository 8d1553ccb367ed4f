"""Small corpora for the text operators. All of their words are made up for the tests."""

import base64
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kilotrace.llm.pretokens import SPLIT_PATTERN, get_tokenizer_path
from kilotrace.llm.queries import RANKS_FILE

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "anchor block count digest first ids kept key label node perplexity score spans start text_hash toxic words".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "It's we'll THEY'RE 'sx 1234567 a1b2",
    "a  b   c\n\n d \n",
    "x   y  z 　\x85q \x1c\x1d r",
    "Ünï ΟΔΟΣ İı 漢字かな привет, мир. 🙂🙂 é",
    "nul\x00byte ﻿ \U0010ffff",
    "end.\nnext, ...and <|endoftext|> more\n <|endoftext|>",
]


def words(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ren tu sha vel or"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, **word_options) -> str:
    return " ".join(words(rng, num_words, **word_options))


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = words(rng, 1)[0]
    return " ".join(tokens)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns that expose name collisions with an operator's internal columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: lit("other")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(arrow_table).coalesce(3).withColumns(extra_columns)


def sort_null_safe(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by ``repr`` so that rows containing nulls can be ordered."""
    return sorted(map(tuple, rows), key=repr)


@cache
def tiktoken_encoding(
    name: str = RANKS_FILE, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(get_tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
