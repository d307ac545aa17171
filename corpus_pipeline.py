"""Turn raw documents into token ids for training, in five stages.

Every stage takes (spark, docs, folder) and returns a DataFrame; each result
is written and read again before the next stage. All but the last return the
columns of ``documents``. Null and empty texts fail the quality rules, an empty
table gives an empty result, and further columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.llm.bpe_codec import decode_ids, default_vocabulary, encode_texts
from flowdeck.llm.line_dedup import remove_repeated_lines
from flowdeck.llm.minhash_dedup import link_documents
from flowdeck.llm.quality_rules import judge_quality
from flowdeck.llm.source_mix import mix_sources
from flowdeck.llm.text import set_aside
from flowdeck.sinks.tables import stage
from flowdeck.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality rules keep."""
    return judge_quality(docs).where("kept").select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that match an earlier line.

    ``n_chars`` follows the new text.
    """
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_first_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies.

    Rows that repeat both id and text count as one document. Different texts
    under one id are documents of their own. Rows without an id all stay.
    """
    docs, own = set_aside(docs, "doc_id", "text")
    named, digest = docs.where("doc_id IS NOT NULL"), F.xxhash64("text")
    shared = stage(named.groupBy("doc_id").agg(F.min(digest).alias("_first"), F.max(digest).alias("_last"))
                   .where("_first <> _last").select("doc_id", "_first"), "shared_ids")
    # Further texts of an id are linked under numbers from 2^62 on, after all usual ids.
    further = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(2 ** 62))
    named = named.join(shared, "doc_id", "left").withColumn(
        "_link", F.when(F.col("_first") != digest, further).otherwise(F.col("doc_id")))
    kept = (link_documents(named.select(F.col("_link").alias("doc_id"), "text")).where("kept")
            .select(F.col("doc_id").alias("_link")).distinct())
    return (named.join(kept, "_link", "left_semi").dropDuplicates(["_link"]).select(docs.columns)
            .unionByName(docs.where("doc_id IS NULL")).select(own))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the length of the text they decode to."""
    vocabulary = default_vocabulary(spark)
    encoded = encode_texts(docs.select("doc_id", "source", "lang", "text"), vocabulary)
    decoded = decode_ids(encoded, vocabulary)
    return decoded.select("doc_id", "source", "lang", "ids", F.size("ids").alias("n_tokens"),
                          F.length("decoded").alias("n_decoded"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate documents", keep_first_of_near_copies),
    ("source mix", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "_"))
    return docs
