"""Replace PII with keyed surrogates that are consistent and unique across a corpus."""

import hmac
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    lower,
    struct,
    xxhash64,
)

from freshet.llm.entities import (
    PII_PREFILTER_PATTERN,
    generate_surrogate,
    find_mentions,
    match_original_format,
)
from freshet.operators.keys import lookup_join
from freshet.workspace import materialize, temporary_steps

# After this many collisions, assume the format is saturated and lengthen the surrogate by a character or syllable.
ATTEMPTS_PER_FORMAT = 4

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
_REWRITTEN_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def replace_personal_data(
    docs: DataFrame, key: str, max_attempts: int = 64
) -> DataFrame:
    """Replace names, e-mail and IP addresses, phone, card, account and national id numbers, and secrets.

    A surrogate preserves the kind, gender, script and format of the original. It is derived only from
    ``key`` and the entity, so every mention of an entity in the corpus gets the same one. A surrogate that
    collides with a real entity in the corpus or with another surrogate is regenerated, so distinct entities
    stay distinct. Exceeding ``max_attempts`` raises an error. Keep the key secret: anyone who has it can
    verify a guess at an original value.

    Names are only detected after a title, a common given name or an introduction such as "my name is".
    Initials and particles such as "von" are preserved. Account numbers are IBANs. Secrets are password
    and token assignments, passwords in URLs, known access key formats, and private keys.

    Returns all rows and columns of ``docs``, with the updated ``text`` and the ``spans`` of its surrogates
    (``kind`` and the character offsets ``start`` and ``end``). Text without entities, including null or empty
    text, is unchanged and has no spans. Ids don't affect the result, so they may be null or duplicated.
    """
    pseudonymizer = _Keyed(key.encode())
    hashed_docs = docs.select(
        struct("*").alias("row"), xxhash64("doc_id", "text").alias("doc")
    )
    with temporary_steps(docs.sparkSession) as persist_result:
        schema = "doc long, entity binary, kind string, value string"
        mentions = materialize(
            hashed_docs.select("doc", "row.text").mapInArrow(
                pseudonymizer.detect, schema
            )
        )
        collisions = (
            _resolve_surrogate_collisions(
                mentions.drop("doc").distinct(), pseudonymizer, max_attempts
            )
            .filter("draw > 0")
            .select("entity", "draw")
        )
        collisions_by_doc = lookup_join(
            mentions, collisions, ["entity"], "inner"
        ).groupBy("doc")
        retries = persist_result(
            collisions_by_doc.agg(
                collect_set(struct("entity", "draw")).alias("redraws")
            )
        )

    # The UDF recomputes first-attempt surrogates, so only entities that collided need to be joined back.
    @arrow_udf(
        "struct<text: string, spans: array<struct<start: int, end: int, kind: string>>>"
    )
    def rewrite_texts(texts: pa.Array, retries: pa.Array) -> pa.Array:
        rewritten = [None] * len(texts)
        for row_idx in _find_pii_candidate_rows(texts):
            attempt_by_entity = {
                retry["entity"]: retry["draw"]
                for retry in retries[row_idx].as_py() or ()
            }
            rewritten[row_idx] = pseudonymizer.rewrite(
                texts[row_idx].as_py(), attempt_by_entity
            )
        return pa.array(rewritten, _REWRITTEN_TYPE)

    rewritten_docs = lookup_join(hashed_docs, retries, ["doc"]).withColumn(
        "new", rewrite_texts("row.text", "redraws")
    )
    updated_row = col("row").withField("text", coalesce("new.text", "row.text"))
    return rewritten_docs.select(
        updated_row.withField("spans", coalesce("new.spans", array())).alias("row")
    ).select("row.*")


def _resolve_surrogate_collisions(
    entities: DataFrame, pseudonymizer: "_Keyed", max_attempts: int
) -> DataFrame:
    """Find each entity's first attempt (``draw``) that yields an unused surrogate. Ties go to the smallest digest."""

    @arrow_udf("string")
    def generate_surrogates(
        entities: pa.Array, kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (entities, kinds, values, attempts))
        return pa.array(map(pseudonymizer.surrogate, *columns), pa.string())

    pending = materialize(entities)
    reserved = pending.selectExpr("lower(value) AS surrogate")
    resolved_dfs = []
    for attempt in range(max_attempts):
        candidates = pending.withColumn(
            "surrogate",
            lower(generate_surrogates("entity", "kind", "value", lit(attempt))),
        )
        available = materialize(candidates.select("entity", "surrogate")).join(
            reserved, "surrogate", "anti"
        )
        assigned = materialize(
            available.groupBy("surrogate").agg(
                F.min("entity").alias("entity"), lit(attempt).alias("draw")
            )
        )
        resolved_dfs.append(assigned)
        pending = materialize(pending.join(assigned, "entity", "anti"))
        reserved = reserved.union(assigned.select("surrogate"))
        if pending.isEmpty():
            return reduce(DataFrame.union, resolved_dfs)
    raise RuntimeError(
        f"{pending.count()} entities found no free surrogate in {max_attempts} draws."
    )


def _find_pii_candidate_rows(texts: pa.Array) -> list[int]:
    return np.flatnonzero(
        pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).fill_null(False)
    ).tolist()


@dataclass(frozen=True)
class _Keyed:
    """Pseudonymization steps that need the secret key. Entities are identified by an HMAC that hides their value."""

    key: bytes = field(repr=False)

    def entity(self, kind: str, value: str) -> bytes:
        return hmac.digest(self.key, f"{kind}:{value}".encode(), "sha256")[:16]

    def surrogate(self, entity: bytes, kind: str, value: str, attempt: int) -> str:
        rng = Random(hmac.digest(self.key, entity + attempt.to_bytes(4), "sha256"))
        return generate_surrogate(kind, value, rng, attempt // ATTEMPTS_PER_FORMAT)

    def detect(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mentions = [
                {
                    "doc": batch["doc"][row_idx].as_py(),
                    "entity": self.entity(kind, value),
                    "kind": kind,
                    "value": value,
                }
                for row_idx in _find_pii_candidate_rows(batch["text"])
                for kind, value in {
                    (mention.kind, mention.value)
                    for mention in find_mentions(batch["text"][row_idx].as_py())
                }
            ]
            if mentions:
                yield pa.RecordBatch.from_pylist(mentions)

    def rewrite(self, text: str, attempt_by_entity: dict[bytes, int]) -> dict:
        parts, spans, read_pos, write_pos = [], [], 0, 0
        for start, end, kind, value in find_mentions(text):
            entity = self.entity(kind, value)
            surrogate = match_original_format(
                text[start:end],
                kind,
                self.surrogate(entity, kind, value, attempt_by_entity.get(entity, 0)),
            )
            parts += [text[read_pos:start], surrogate]
            write_pos += start - read_pos + len(surrogate)
            spans.append((write_pos - len(surrogate), write_pos, kind))
            read_pos = end
        return {"text": "".join(parts) + text[read_pos:], "spans": spans}
