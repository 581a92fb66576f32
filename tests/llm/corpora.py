"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCS = "doc_id bigint, text string"
# Column names that the operators use internally, plus one that requires quoting.
CLASHING_NAMES = [
    "key",
    "row",
    "spans",
    "digest",
    "group",
    "range",
    "place",
    "features",
    "prediction",
    "a.b",
]
CLASHING_NAMES += [
    "_fields",
    "_found",
    "_verdict",
    "_copy",
    "_signals",
    "_quoted",
    "_features",
    "_ngrams",
    "_original",
]
CLASHING_NAMES += ["_word", "_bits"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def random_words(seed: int, n_words: int) -> list[str]:
    """Generate random words in which repeated n-grams are highly unlikely."""
    rng = Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(n_words)
    ]


def apply_random_edits(words: list[str], n_edits: int, rng: Random) -> list[str]:
    """Return a copy of `words` with `n_edits` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos, n_removed, n_added = rng.randrange(len(words)), *rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + n_removed] = random_words(rng.getrandbits(32), n_added)
    return words


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with null, empty or very long text, all whitespace types, and null, extreme or duplicate IDs."""
    first, second, third = (
        " ".join(random_words(seed, 60)) for seed in (901, 902, 903)
    )
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\v\f\r"),
        (9004, "one"),
        (9005, "ONE\n"),
        (
            9006,
            "É é \u00a0 \u2003x \x1c \x85 \U0001f375 a\x00b e\u0301 <|endoftext|> it's",
        ),
        (9007, " ".join(random_words(904, 40_000))),
        (9008, "x" * 20_000),
        (9009, first),
        (9009, first),
        (9010, second),
        (9010, third),
        (None, second.replace(" ", "\t\r\n")),
        (None, " ".join(random_words(905, 60))),
        (None, None),
        (-(2**62), "the " * 200),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def assert_clashing_columns_survive(result: DataFrame) -> None:
    rows = result.collect()
    assert rows
    assert all(row[name] == name for row in rows for name in CLASHING_NAMES)
    assert len(set(result.columns)) == len(result.columns)
