"""The corpus jobs: each applies one operator to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.llm import kd_search, license_join, phrase_mining, prefix_bpe, secret_index, simhash_groups, token_store, toxic_spans, url_model, warc_archive, winnowing
from tabfit.session import new_work_dir

#: Hosts and paths that are accepted or rejected outright.
URL_RULES = (
    url_model.Rule("allow", "com"),
    url_model.Rule("block", "example.com", "/en/"),
    url_model.Rule("allow", "www.example.com", "/en/"),
    url_model.Rule("block", "net", "/es/"),
    url_model.Rule("block", "net", "/fr/"),
)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC files, read them back, and say how each page is stored."""
    path = new_work_dir(spark, "page-archive")
    warc_archive.write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    number = lambda uri: F.regexp_extract(uri, r"<urn:page:(-?\d+)>", 1).try_cast("bigint")
    records = warc_archive.read_archive(spark, path)
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def token_archive(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Store the token ids of every document, end id included, and check them as read back."""
    path = new_work_dir(spark, "token-store")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_store(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_file, end_id=2)
    return token_store.read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's url by URL_RULES and, where none fits, by the language models."""
    return url_model.judge(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, among all embeddings, of each whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return kd_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, 13 words or more in a row."""
    found = winnowing.contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word-shingle fingerprints differ in at most two bits."""
    return simhash_groups.near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=3, bits=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = toxic_spans.tag(docs, toxic_spans.fit(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal strings in every document."""
    found = secret_index.secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kinds = F.transform("spans", lambda s: s["kind"])
    count = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    shown = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *count, F.sha2(shown, 256).alias("base_sha256"), shown.alias("spans"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary, and decode it again."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = prefix_bpe.read_vocabulary(path)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    decoded = prefix_bpe.decode(prefix_bpe.encode(docs, vocabulary).drop("text"), vocabulary)
    n_tokens = (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names or carries the notice of."""
    found = license_join.licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    places = F.aggregate("phrases", F.lit(0).cast("bigint"), lambda n, p: n + p["places"])
    first, last = F.array_min(F.transform("phrases", lambda p: p["first"])), F.array_max(F.transform("phrases", lambda p: p["last"]))
    named = F.array_sort(F.array_distinct(F.transform("phrases", lambda p: p["label"])))
    return found.select(
        "doc_id", "n_words", places.alias("n_base"), first.alias("first_word"), last.alias("last_word"),
        F.array_join(named, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def phrase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most remarkable phrases of two or three words in each language."""
    return phrase_mining.collocations(spark.read.parquet(f"{data_dir}/documents.parquet"), most_words=3, least=10, cover=50, top=2000)
