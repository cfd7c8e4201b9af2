"""Test helpers for generating synthetic text and small corpus tables."""

import random
import re

from laytime.llm.tables import SCHEMAS
from laytime.sources.tables import create_small_table

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": "ka ti ro mu sen pa lo vik da ne hul ja".split(),
    "bb": "sch ö ber ung zei wä cht pf eu grü tz ig".split(),
    "cc": "жи до ра не ку ли сто ва мы чё бе ях".split(),
}

# Caller-supplied columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "result",
    "draw",
    "cell",
    "plan",
    "running",
    "features",
    "terms",
    "key",
    "node",
    "judgement",
    "a.b",
)


def generate_text(seed, num_words=80, language="aa"):
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_words(text, positions, prefix="zzz"):
    return " ".join(
        f"{prefix}{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def table(spark, name, rows):
    return create_small_table(spark, rows, SCHEMAS[name])


def documents(spark, rows):
    """Create a documents table from ``(doc_id, text)`` tuples, optionally extended with language and source."""
    padded_rows = [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows]
    return table(spark, "documents", [(*row, len(row[1] or "")) for row in padded_rows])


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(df):
    arrow_table = df.toArrow()
    assert all(
        set(arrow_table[name].to_pylist()) == {"mine"} for name in CONFLICTING_COLUMNS
    )


def collect_doc_ids(df):
    return sorted(
        df.select("doc_id").toArrow()["doc_id"].to_pylist(),
        key=lambda value: (value is None, value),
    )
