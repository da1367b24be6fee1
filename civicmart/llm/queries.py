"""The corpus operators with production parameters, each over its whole table in a folder of Parquet tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.llm.exact_dedup import equal_texts
from civicmart.llm.html_text import extract_main_text
from civicmart.llm.jaccard import link_similar
from civicmart.llm.language import identify_languages, train_letter_model
from civicmart.llm.line_dedup import drop_shared_lines
from civicmart.llm.mixing import mix_sources
from civicmart.llm.packing import pack_sequences
from civicmart.llm.personal_data import BASE, find_personal_data
from civicmart.llm.resampling import resample
from civicmart.llm.sharding import deal_to_shards, write_shards
from civicmart.llm.token_counts import count_tokens
from civicmart.llm.vectors import link_near_vectors
from civicmart.sources.storage import workspace


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines others share and the digest of what stays."""
    kept = drop_shared_lines(_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words the mix of sources takes."""
    mixed = mix_sources(_documents(spark, folder).select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its near copies' group by four-word shingles, 85 parts of 100 in common."""
    return link_similar(_documents(spark, folder), words=4, percent=85)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to 16 shuffled shards; per document, its place there and what is stored of it."""
    dealt = deal_to_shards(_documents(spark, folder).select("doc_id", "text"), shards=16)
    stored = write_shards(dealt, workspace(spark, "shards", uuid4().hex))
    text = F.coalesce("text", F.lit(""))
    return stored.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group of documents with the same text and the one that stays."""
    return equal_texts(_documents(spark, folder)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document, its place in a training sequence of at most 2048 tokens."""
    packed = pack_sequences(_documents(spark, folder))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding, how many others nearly equal it and the group they form."""
    return link_near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page, its main text."""
    texts = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its language; null where it has none."""
    docs = _documents(spark, folder)
    found = identify_languages(docs.select("doc_id", "text", "source", "lang"), train_letter_model(docs), F.col("source"), F.col("lang"))
    return found.select("doc_id", "language", F.col("language").isNotNull().alias("kept"), "certainty")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much personal data it has and where."""
    found = find_personal_data(_documents(spark, folder).select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.sha2(listed(F.filter("spans", lambda x: x["kind"].isin(*BASE))), 256)
    return found.select("doc_id", *map(number, BASE), base.alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how near its words are to the benchmark's, and its rank among the tenth that is drawn for that."""
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    return resample(_documents(spark, folder), target, percent=10, longest=1)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of tokens and whether these are more than 4096."""
    return count_tokens(_documents(spark, folder))
