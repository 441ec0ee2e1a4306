"""Helpers for building small test corpora. All texts are synthetic, including the malformed and abusive ones."""

import random
import re

import duckdb

from reelyard.definitions import get_definition_sql

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

_SYLLABLES = (
    "ba",
    "del",
    "fin",
    "gro",
    "hu",
    "jé",
    "kal",
    "lo",
    "mer",
    "nu",
    "pa",
    "ris",
    "sto",
    "tü",
    "van",
    "wo",
)


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 2, 3))))
        for _ in range(count)
    ]


def random_prose(rng: random.Random, count: int) -> str:
    """Generate `count` words of text, with ten words per sentence and forty per line."""
    words = random_words(rng, count)
    words[::10], words[9::10] = [word.title() for word in words[::10]], [
        word + "." for word in words[9::10]
    ]
    return "\n".join(
        " ".join(words[start : start + 40]) for start in range(0, count, 40)
    )


def random_junk(rng: random.Random, kind: int, count: int = 120) -> str:
    words = random_words(rng, count)
    return [
        " ".join(word + rng.choice("#*$%&") * 3 for word in words),
        " | ".join(words),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(word for word in words[: count // 20] for _ in range(20)),
    ][kind % 4]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = f"edit{rng.randrange(10**9)}"
    return edited


def plain_words(text: str | None, fold_case: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if fold_case else text
    )


def with_clashing_columns(df, *names):
    """Add columns that collide with an operator's internal column names, plus one whose name needs quoting."""
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in ("row", "version", "key", "odd.name", *names)
        ),
    )


def run_reference_sql(name: str, **tables) -> list[tuple]:
    """Run the named SQL definition on the given DataFrames in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table, df in tables.items():
            connection.register(table, df.toArrow())
        return connection.execute(get_definition_sql(name)).fetchall()
