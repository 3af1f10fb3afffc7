"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the full output of the previous stage, and the input table
directory. Every stage except the last returns documents with the same columns as its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from freshet.llm.importance import gumbel_top_k, compute_importance_weights
from freshet.llm.line_dedup import remove_repeated_runs
from freshet.llm.minhash import find_near_duplicate_documents
from freshet.llm.mixing import mix_documents, plan_mix, assign_round_robin_weights
from freshet.llm.packing import pack_documents
from freshet.llm.queries import PACKING_TOKENIZER, SOURCE_WEIGHTS, sample_quality_target
from freshet.llm.vocabularies import resolve_vocabulary_path
from freshet.operators.keys import lookup_join
from freshet.sources.tables import read_table
from freshet.workspace import materialize, temporary_steps


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling towards the quality target. Rows sharing an id are kept or dropped together."""
    return _drop_rejected_docs(
        docs,
        gumbel_top_k(
            compute_importance_weights(docs, sample_quality_target(spark, sf_dir))
        ),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated runs of lines and update ``n_chars``. Drop documents that become blank as a result."""
    cleaned = remove_repeated_runs(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    )
    is_changed = size("removed_lines") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("rest.n_chars"))
    columns = {name: col("rest")[name] for name in docs.columns} | {
        "text": col("text"),
        "n_chars": n_chars,
    }
    filtered = cleaned.filter(~is_changed | col("text").rlike(r"\S"))
    return filtered.select(*(column.alias(name) for name, column in columns.items()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Documents with no words or a null id are retained."""
    return _drop_rejected_docs(docs, find_near_duplicate_documents(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and sort documents so that each source has its target share of the original word count."""
    return mix_documents(
        docs, plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks, each with its token ids and position in a sequence."""
    return pack_documents(docs, resolve_vocabulary_path(PACKING_TOKENIZER))


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with temporary_steps(spark) as persist_result:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))


def _drop_rejected_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    # Use a sort-merge join: the rejected ids grow with the corpus, so they must not be broadcast.
    rejected_ids = decisions.filter("NOT kept").select("doc_id").hint("merge")
    return lookup_join(
        docs.select("doc_id", struct("*").alias("row")),
        rejected_ids,
        ["doc_id"],
        "anti",
    ).select("row.*")
