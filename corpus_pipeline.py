"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before left, written as Parquet and
read again, so a failed run can be resumed there and no lineage grows.  All but
the last return the columns of ``documents``.

Null texts, and texts without a letter, end at the first stage.  Documents without
an id are documents like others; of copies, one with an id stays.  Columns beyond the
known ones pass through.  Empty tables pass through every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankset.llm.byte_bpe import ByteBpe, read_ranks, tokenized_columns
from crankset.llm.language_id import fit_language_model, identify_language
from crankset.llm.near_duplicates import near_duplicates
from crankset.llm.secret_scan import redact_secrets
from crankset.llm.source_mix import mix_sources, mixed_documents
from crankset.session import new_work_dir
from crankset.sources.tables import read_table


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the character count of its new texts, as ``docs`` has it."""
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def _with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``__key`` that is never null: the id, or above all ids a hash of the row."""
    of_row = F.xxhash64(*docs.columns).bitwiseAND((1 << 62) - 1) + (1 << 62)
    return docs.withColumn("__key", F.coalesce(F.col("doc_id").cast("long"), of_row))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the language model rejects; fill in the languages that are missing."""
    model = fit_language_model(docs)
    found = docs.withColumn("__found", identify_language(model, F.col("text"))).where("__found.accepted")
    return found.withColumn("lang", F.coalesce("lang", "__found.lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of repeated rows."""
    keyed = _with_key(docs)
    kept = near_duplicates(keyed, "__key").where("kept").select("__key")
    return keyed.join(kept, "__key", "left_semi").select(*docs.columns).dropDuplicates()


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts; every document stays."""
    return _with_text(docs, docs.withColumn("text", redact_secrets(F.col("text"))))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out the sources until they have their target weights.

    A document appears once for each pass over its source that takes some of it.
    """
    keyed = _with_key(docs)
    return _with_text(docs, mixed_documents(keyed, mix_sources(keyed, "__key"), "__key"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to it again."""
    bpe = ByteBpe(spark, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    encoded = tokenized_columns(docs, bpe).withColumn("intact", F.col("decoded") == F.col("text").cast("binary"))
    return encoded.select("doc_id", "source", "lang", "n_tokens", "ids", "intact")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret redaction", redact_credentials),
    ("source mixing", mix_to_weights),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
