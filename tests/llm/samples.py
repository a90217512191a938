"""Synthetic test texts and helpers for building DataFrames from them."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortscan.llm.corpus import get_tokenizer_path
from cohortscan.llm.jobs import TOKENIZER
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row key kept count rank node group x ids piece length offset score grade fingerprint
    text_hash n_words n_tokens host keys origin leader digest predicted component_id""".split()

_SYLLABLES = "ba ke li mo nu pra sté tü zo the an er".split()
_LEXICON = sorted(
    {"".join(random.Random(n).choices(_SYLLABLES, k=1 + n % 3)) for n in range(2000)},
    key=str.upper,
)


def make_prose(seed: int, n_words: int) -> str:
    """Generate random words and punctuation that resemble well-formed text."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=n_words)
    return "".join(rng.choice(_LEXICON) + separator for separator in separators).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two words",
    "  Leading and   trailing \n\n space\t",
    "É é ß İ   no break em 　 \x85x \x1c\x00 \U0001f600\U0001f600 漢字 ١٢٣",
    "it's they'll WE'RE 'tis # $5 3.14 <|endoftext|> !!",
    "a  \n\nb   c\r\n\r\nd  “q”",
    "a" * 3001,
    "la " * 40,
    "same line\nsame line\n\n\nsame line \n",
]
LONG_TEXT = make_prose(0, 60_000)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as empty."""
    return (text or "").encode().lower().decode()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition and add columns whose names collide with the operators' internal columns."""
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash"))
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame and apply ``with_conflicting_columns``."""
    return with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))


def reference_token_ids(
    texts: Iterable[str | None], tokenizer_name: str = TOKENIZER
) -> list[list[int]]:
    """Return the token ids that the tokenizers library produces for each full text."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        merged = components[src] | components[dst]
        for node in merged:
            components[node] = merged
    return components
