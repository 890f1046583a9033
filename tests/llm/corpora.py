"""Small test corpora. All words, insults and addresses are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basketlens.runtime import create_small_table

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at es en or nt ti ing ea st ly".split(),
    "south": "ción os as ra do ta que ll ñ ez ga mi ja bo ue ie rr ado".split(),
    "east": "да ро ни ко ст ва ле по ть ов ый за ми".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "x",
    "12 345 !!!",
    "  leading and trailing  ",
    "it's  they'll\u00a0 been\u2003 <|endoftext|>  <|endoftext|>\n\n <|end",
    "naïve e\u0301 İstanbul ß 漢字 かな 😀😀 \U0010ffff \x00 nul",
    "a" * 5000,
    "ends with a space ",
    "starts without one",
]

# Output and intermediate column names used by the operators.
CLASHING_NAMES = """
    score toxic label row size digest position rank weight length start ids piece kept keep_id node tokens
    family licence tree edits host path verdict others copy lane block selected lang_pred component_id _salt
""".split()


def generate_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    """Generate sentences and paragraphs of random synthetic words."""
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def replace_random_words(rng: random.Random, text: str, n_changes: int) -> str:
    """Replace up to ``n_changes`` randomly chosen words in ``text`` with new ones."""
    words = text.split(" ")
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding a dummy column for each of ``CLASHING_NAMES`` not in the schema."""
    df = create_small_table(spark, rows, schema)
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame using ``table``, with sequential ids starting at 0."""
    return table(spark, enumerate(texts))
