"""Prepares the ``documents`` table for training: each stage works on what the one before kept.

Toxic texts, near duplicates and texts that repeat benchmark items go; secrets are masked in the
texts that stay; the last stage adds token ids. All stages but the last return the columns of
``documents``, and further columns of their input under any name.

Every row is judged on its own, so ids may be missing or shared. A null text counts as empty: it is never
toxic or contaminated and holds no secrets; as near duplicates, all texts without words are alike. An
empty table stays empty.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.llm import prefix_bpe, secret_index, simhash_groups, toxic_spans, winnowing
from tabfit.llm.staging import stored


def _free(name: str, docs: DataFrame) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, stored, with a number of each row's own, and the name of that column."""
    row = _free("row", docs)
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents"), row


def _without(rows: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """Numbered ``rows`` but for those in ``dropped``; these are stored first, so few need no shuffle of texts."""
    gone = stored(dropped, "dropped-documents").toDF("dropped")
    return rows.join(gone, rows[row] == gone["dropped"], "left_anti").drop(row)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, learned from the table ``labels``.

    Where the labels teach nothing, all documents stay.
    """
    field = toxic_spans.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    if not field.learned:
        return docs
    score = _free("toxicity", docs)
    scored = toxic_spans.tag(docs, field, score_col=score, spans_col=_free("toxic_spans", docs))
    return scored.where(F.col(score) < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the first with the smallest id, or without any id the first."""
    rows, row = _numbered(docs)
    no_id = F.when(F.col("doc_id").isNull(), 1).alias("no_id")  # null, which sorts first, where there is an id
    ranked = rows.select(F.struct(no_id, "doc_id", F.col(row).alias("row")).alias("rank"), "text")
    groups = simhash_groups.near_duplicates(ranked, id_col="rank", shingle=3, bits=2)
    return _without(rows, row, groups.where("rank.row <> component_id.row").select("rank.row"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    rows, row = _numbered(docs)
    found = winnowing.contamination(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_col=row)
    return _without(rows, row, found.where("contaminated").select(row))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask passwords, access keys and long hexadecimal strings; n_chars follows the new text."""
    rows, row = _numbered(docs)
    found = secret_index.secrets(rows.select(row, "text"), id_col=row).where("size(spans) > 0")
    mark = _free("secret_row", rows)
    secret = stored(found.select(F.col(row).alias(mark)), "documents-with-secrets")
    has_secret = F.col(mark).isNotNull()
    joined = rows.join(secret, rows[row] == secret[mark], "left")
    text = F.when(has_secret, secret_index.masked(F.col("text"))).otherwise(F.col("text"))
    clean = joined.withColumn("text", text)
    n_chars = F.when(has_secret, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", n_chars).select(*docs.columns)


def add_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add token_ids (little-endian 32-bit integers) and n_tokens of the byte-level vocabulary in TOKENIZER_DIR."""
    vocabulary = prefix_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return prefix_bpe.encode(docs, vocabulary).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written as Parquet before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
