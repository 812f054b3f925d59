"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go hu ké lo mü na po ri su ta ve wo".split()

# Bad rows to expect in a real corpus: null ids and texts, blank texts, duplicate ids and duplicate rows.
EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\n\x0b\x0c\r "),
    (None, "a text without an id"),
    (None, None),
    (9003, "the same row twice"),
    (9003, "the same row twice"),
    (9004, "one id"),
    (9004, "for two texts"),
    (-9005, "ÉCOLE\xa0École \U0001f600 nul\0byte \x1c\x85 end\n"),
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "count digest first frequent host ids key kept length measures node offset origin original passages path piece "
    "rank record rejected root row rule salt Score serial shard size SLOT sort_key sort_range spans start term verdict"
).split()


def prose(chance: random.Random, words: int) -> str:
    """Generate random text with the given word count, from a vocabulary in which short words are common."""
    return " ".join(
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 3)))
        for _ in range(words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").translate(_TO_LOWER)


def create_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from `rows` with at most three partitions."""
    return spark.createDataFrame(rows, schema).coalesce(3)


def add_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column with the sentinel value "mine" for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def get_preserved_columns(df: DataFrame) -> set[str]:
    """Return the names of the columns that still hold the sentinel value "mine" in the first row."""
    return {name for name, value in df.first().asDict().items() if value == "mine"}


def reference_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    """For each node, return the smallest node index in its connected component."""
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = (
            [low if root == high else root for root in roots] if low != high else roots
        )
    return roots
