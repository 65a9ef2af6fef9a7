"""Each operator of this package applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``, reads its whole table and returns
the operator's result, with digests in the place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crankset.llm import (byte_bpe, collocations, contamination, language_id, license_scan, near_duplicates,
                          nearest_vectors, secret_scan, shards, similar_vectors, source_mix,
                          token_alignment)
from crankset.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs, and which one stays."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight 3, 1, 2 takes of each document."""
    return source_mix.mix_sources(read_table(spark, data_dir, "documents")).drop("pieces")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document; a third of them is never learned from."""
    documents = read_table(spark, data_dir, "documents")
    model = language_id.fit_language_model(documents.where(~held_out(F.col("doc_id"))))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                            language_id.identify_language(model, F.col("text")).alias("language")) \
        .select("doc_id", "held_out", "language.*")


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of each document with digests of its ids and of their decoding."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    bpe = byte_bpe.ByteBpe(spark, byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken")))
    return byte_bpe.tokenized_columns(read_table(spark, data_dir, "documents"), bpe).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the credentials in each document."""
    found = read_table(spark, data_dir, "documents").select(
        "doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("found", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secret_scan.span_list(known), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("found")).alias("spans"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    return shards.balanced_shards(read_table(spark, data_dir, "documents")).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return similar_vectors.similar_vectors(read_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_vectors.nearest_vectors(embeddings, embeddings.where("vec_id % 50 = 0"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices in all documents, with the part of each that is there."""
    return license_scan.license_scan(read_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which."""
    found = contamination.benchmark_matches(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                            read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def token_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer cover each document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.aligned_tokens(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.link_counts(aligned.withColumn("groups_sha256", digest).drop("text", "groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_inside")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
