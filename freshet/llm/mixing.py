"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from freshet.llm.ordering import add_running_total
from freshet.operators.keys import lookup_join
from freshet.workspace import materialize, temporary_steps

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_DOCUMENT_KEY = ["doc_id", "source", "digest"]


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and at which positions each document appears in a stream of ``budget`` words.

    ``weights`` has one ``weight`` per ``source``. The budget defaults to the corpus word count and is split
    by weight. Each source is capped at ``max_epochs`` epochs, and any shortfall goes to the other sources.

    Each source is a queue of its shuffled documents, repeated for every epoch. A document's virtual
    finish time is the queue's cumulative word count through that document, divided by the source's target.
    The stream is all queues sorted by finish time and truncated at the budget, so any span of it matches
    the target proportions as closely as whole documents allow.

    Returns ``doc_id``, ``source``, a ``digest`` of the text, its ``size`` in words, the number of identical
    ``rows``, the ``source_size``, the source's ``target``, the document's start ``positions`` in the
    stream, and the words ``taken`` from each of its rows.

    Duplicate rows are queued together. A null source or id is treated as a regular value. Null or blank
    texts and sources without a positive weight are never selected. Ties are broken by ascending source, so
    the plan is deterministic. Empty input gives an empty plan.
    """
    word_count = (
        zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long").alias("size")
    )
    total_words = col("size") * col("rows")
    num_ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with temporary_steps(docs.sparkSession) as persist_result:
        doc_sizes = docs.select(
            "doc_id", "source", xxhash64("text").alias("digest"), word_count
        )
        doc_sizes = materialize(
            doc_sizes.groupBy(*_DOCUMENT_KEY, "size").agg(count("*").alias("rows"))
        )
        sources = doc_sizes.groupBy("source").agg(
            F.sum(total_words).alias("source_size")
        )
        sources = lookup_join(
            sources,
            weights.selectExpr("source", "double(weight)").filter("weight > 0"),
            ["source"],
        )
        budgeted = lookup_join(
            doc_sizes,
            materialize(_allocate_source_budgets(sources, budget, max_epochs)),
            ["source"],
        )

        # Hashes are uniform, as are words over finish times, so neither sort needs to sample range boundaries.
        random_key = xxhash64(lit(seed), "doc_id", "digest")
        queue_order = [random_key, "doc_id", "digest"]
        hash_range = floor(random_key / 2.0**64 * num_ranges)
        queues = materialize(
            add_running_total(
                budgeted, "queued", total_words, queue_order, hash_range, by=["source"]
            )
        )
        epochs = queues.filter("size > 0 AND target > 0").withColumn(
            "epoch", explode(lit(list(range(max_epochs))))
        )
        with_finish_time = epochs.withColumn(
            "finish", expr("(epoch * source_size + queued) / target")
        )
        stream_order = ["finish", "source", "epoch", "queued"]
        finish_range = floor(col("finish") * num_ranges)
        stream = add_running_total(
            with_finish_time, "streamed", total_words, stream_order, finish_range
        )

        positions = array_sort(collect_list(col("streamed") - total_words)).alias(
            "positions"
        )
        selected = (
            stream.filter("streamed <= budget").groupBy(*_DOCUMENT_KEY).agg(positions)
        )
        plan = lookup_join(queues, selected, _DOCUMENT_KEY).withColumn(
            "positions", coalesce("positions", array())
        )
        return persist_result(
            plan.drop("budget", "queued").withColumn(
                "taken", col("size") * size("positions")
            )
        )


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, with all their columns, repeated and ordered according to ``plan``."""
    keyed = docs.select(
        struct("*").alias("row"), "doc_id", "source", xxhash64("text").alias("digest")
    )
    selected = lookup_join(
        keyed,
        plan.filter("taken > 0").select(*_DOCUMENT_KEY, "positions"),
        _DOCUMENT_KEY,
        "inner",
    )
    return (
        selected.select("row", explode("positions").alias("position"))
        .orderBy("position")
        .select("row.*")
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by name with nulls last."""
    index = (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1) % len(
        weights
    )
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit([float(weight) for weight in weights])[index])
    )


def _allocate_source_budgets(
    sources: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Allocate ``budget`` by water-filling: each source gets the minimum of its capacity and ``weight * level``.

    As the level rises, sources are exhausted in order of capacity per weight. Assuming that only the sources
    before a given one are exhausted never overestimates the level, so the maximum such estimate is exact.
    The unpartitioned windows cover one narrow row per source, regardless of the number of documents.
    """
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    exhaustion_order = Window.orderBy(asc_nulls_last(capacity / weight), "source")
    preceding = exhaustion_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = exhaustion_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_budget = sources.withColumn(
        "budget", F.sum("source_size").over(all_rows) if budget is None else lit(budget)
    )
    remaining_budget = col("budget") - zeroifnull(F.sum(capacity).over(preceding))
    remaining_weight = greatest(
        F.sum(weight).over(all_rows) - zeroifnull(F.sum(weight).over(preceding)), weight
    )
    with_level = with_budget.withColumn(
        "level", when(weight.isNotNull(), remaining_budget / remaining_weight)
    )
    target = least(capacity, zeroifnull(weight * F.max("level").over(all_rows)))
    return with_level.select("source", "source_size", target.alias("target"), "budget")
