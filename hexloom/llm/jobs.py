"""Ready-made jobs over a folder of tables: ``job(spark, folder) -> DataFrame``.

The tables are ``documents (doc_id, text, lang, source)``, ``labels (doc_id,
quality, toxic)``, ``benchmark (item_id, text)``, ``pages (page_id, url,
html)`` and ``embeddings (vec_id, embedding, label)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.llm import (
    decontaminate,
    exact_dedup,
    html_text,
    mixing,
    personal_data,
    repeated_runs,
    sharding,
    simhash,
    token_alignment,
    toxicity,
    url_filter,
    vector_dedup,
)
from hexloom.session import checkpointed


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies inside benchmark passages, and which items it holds."""
    report = decontaminate.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document, with counts per kind."""
    base, kinds = personal_data.BASE_KINDS, personal_data.BASE_KINDS + personal_data.MORE_KINDS
    found = personal_data.find_personal_data(table(spark, folder, "documents"), kinds)
    return found.select(
        "doc_id",
        *[F.size(k.name).cast("long").alias(f"n_{k.name}") for k in base],
        F.sha2(personal_data.spans_as_text(base), 256).alias("base_sha256"),
        personal_data.spans_as_text(kinds).alias("spans"),
        *[F.size(k.name).cast("long").alias(f"n_{k.name}") for k in personal_data.MORE_KINDS],
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources by target weights takes from every document."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    rows = checkpointed(mixing.sized(docs).withColumn("doc", F.struct("doc.doc_id")))
    plan = mixing.plan_mix(rows)
    return plan.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector among the near-duplicates of its label."""
    return vector_dedup.near_duplicates(table(spark, folder, "embeddings"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    text = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", text.alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document when all are cut into files of bounded size."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    rows = checkpointed(sharding.with_bits(docs).withColumn("doc", F.struct("doc.doc_id")))
    return sharding.assign_shards(rows).select("doc.doc_id", "shard", "bytes")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep every page, by rules for its url and else by the reputation of its host.

    The label with a page's id tells how the page turned out: one of low
    quality, or toxic, is bad.
    """
    bad = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).when(F.col("quality").isNotNull(), 0)
    outcomes = table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return url_filter.judge_pages(table(spark, folder, "pages"), outcomes)


def learnable(labels: DataFrame) -> DataFrame:
    """Labels that models may learn from: one document in four is held out to measure them."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with a mark on those held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, learnable(table(spark, folder, "labels")))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.scorer()("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The passages of every document that repeat themselves, its longest one, and digests of all and of the rest."""
    found = repeated_runs.collapse_repeats(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("s"), (-r.period).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.s")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.p")).alias("period"),
        F.expr("1000 * longest.length div -longest.p").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def token_alignment_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary fall together in every document.

    ``tokenizers`` is the folder of their files ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model``, by default that of the variable TOKENIZER_DIR.  Only
    the driver reads it.
    """
    where = tokenizers or os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(where, name), "rb") as file:
            files.append(file.read())
    aligned = token_alignment.align_tokens(table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rated = token_alignment.rate_links(aligned.withColumn("groups", digest))
    return rated.select(
        "doc_id",
        F.col("n_first").alias("n_a"),
        F.col("n_second").alias("n_b"),
        F.col("n_links").alias("n_groups"),  # one link a group
        "n_links",
        "n_best",
        F.col("times_sum").alias("count_sum"),
        F.col("groups").alias("groups_sha256"),
    )


EXACT_DUPLICATES_SQL = """
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER same AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER same AS kept, text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256 ORDER BY size DESC, doc_id)
"""


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all whose texts are equal but for white space."""
    groups = exact_dedup.duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
