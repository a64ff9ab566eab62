"""Helpers that build small DataFrames and synthetic text for the corpus tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.session import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row digest score raw features probability prediction label spans words keys load kept class_id
    variant marks group ids start length candidates row_key position licence passage rows node root""".split()


def prose(seed: int, words: int) -> str:
    """Generate random words that almost never repeat within a text or across seeds."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 8)))
        for _ in range(words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = prose(rng.getrandbits(40), 1)
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned (doc_id, text) DataFrame with extra columns to expose name collisions."""
    docs_df = create_literal_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
