"""Helpers for building small synthetic test corpora."""

import random
import re

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key _key _once _key_hash size words scan features copies host group content Score".split()


def random_text(seed, length):
    """Generate random words that share no phrase with text generated from another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdgklmnprstaeiou", k=6)) for _ in range(length)
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, source="site"):
    """Create a documents DataFrame with ids from 0 and extra columns with conflicting names."""
    return add_conflicting_columns(
        create_df(
            spark, DOCS_SCHEMA, [(n, text, source) for n, text in enumerate(texts)]
        )
    )


def add_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS), "1 AS `odd.name`"
    )
