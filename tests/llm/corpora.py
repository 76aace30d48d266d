"""Small synthetic corpora for the tests."""

import random
import re

from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    block cell codes count found group item key line owner place position quality removed row score
    size start tokens values version words
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "ÄÖÜ ßİ 漢字 🙂 x y",
    "a\0b \x1c c\x0bd",
]


def documents(spark, texts, partitions=3):
    """Create a DataFrame from texts (IDs start at 0) or ``(doc_id, text)`` pairs.

    Extra columns with conflicting or dotted names are added to expose column resolution bugs.
    """
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]}
    )


def words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0d]+", lowered)


def generate_words(
    rng: random.Random, length: int, vocabulary: int = 5000
) -> list[str]:
    """Generate synthetic words with a skewed distribution: a few are common and most are rare."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(length))
    return [
        "".join("bcdfgklmnp"[int(digit)] + "o" for digit in str(n)) for n in word_ids
    ]


def mutate_words(rng: random.Random, original: list[str], num_edits: int) -> list[str]:
    mutated = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(mutated) + 1)
        mutated[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return mutated


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}
