"""Helpers for building small test corpora. All text is synthetic."""

import string
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<float>"
# Names that operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = "id row doc block count size score kept rank key part lines new component_id _range _key_0".split()


def create_df_with_conflicting_columns(
    spark: SparkSession, schema: str, rows
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that are likely to cause name collisions."""
    extra_columns = [lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, "a.b")]
    return create_df(spark, schema, rows).repartition(3).select("*", *extra_columns)


def random_words(
    rng: Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def random_sentences(rng: Random, num_sentences: int) -> str:
    """Generate text with a small vocabulary and a fixed word order, so a model can learn it from few examples."""
    slots = [
        "the a",
        "old quiet green small",
        "river stone miller heron",
        "finds passes follows",
        "home us them.",
    ]
    return " ".join(
        rng.choice(slot.split()) for _ in range(num_sentences) for slot in slots
    )


def reference_connected_components(node_ids, edges) -> dict:
    """Map each node to the minimum ID in its connected component, using label propagation."""
    component_ids = {node_id: node_id for node_id in node_ids}
    while pending_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in pending_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
