"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from courtcast.frames import create_local_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row row_key id_order content copies nth digest node key size start piece run kept score toxic length col _salt"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of random pronounceable words."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeioué"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


# (id, text, source) rows covering nulls in every column, ties, duplicates, one id with two texts and a very long text.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n", "a"),
    (None, random_text(1, 60), "b"),
    (None, random_text(2, 40), None),
    (4, random_text(1, 60), "b"),
    (5, random_text(3, 50), "é"),
    (5, random_text(3, 50), "é"),
    (6, random_text(4, 45), "Z"),
    (6, random_text(5, 45), "Z"),
    (-(2**63), "Two Words", ""),
    (2**63 - 1, "two  words", "a"),
    (7, "nul\0byte 🏀 ÉCOLE école", "b"),
    (8, random_text(6, 230_000), "a"),
]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text[, source]) rows, with extra columns to test for name collisions."""
    docs_df = create_local_df(
        spark,
        [(*row, "a")[:3] for row in rows],
        "doc_id bigint, text string, source string",
    )
    extra_columns = {name: lit(name) for name in CLASHING_NAMES} | {
        "odd.name": create_map(lit("k"), lit(1))
    }
    return docs_df.withColumns(extra_columns).coalesce(3)


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders null ids last."""
    return doc_id is None, doc_id


def component_ids(ids: list, edges) -> list:
    """Return the smallest id in each element's connected component. `edges` are pairs of indices into `ids`."""
    components = {index: {index} for index in range(len(ids))}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return [
        min((ids[member] for member in components[index]), key=id_order)
        for index in range(len(ids))
    ]
