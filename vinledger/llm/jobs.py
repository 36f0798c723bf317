"""Entry points: one function per corpus job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder with the Parquet tables ``documents`` (doc_id, text,
lang, source), ``pages`` (page_id, url, html), ``embeddings`` (vec_id,
embedding), ``labels`` (doc_id, toxic) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinledger.llm.html_text import extract_main_text
from vinledger.llm.licenses import scan_licenses
from vinledger.llm.mixing import mix_sources
from vinledger.llm.packing import pack_documents
from vinledger.llm.quality import judge_quality
from vinledger.llm.repeats import remove_repeats
from vinledger.llm.search import rank_documents
from vinledger.llm.shingle_join import link_documents
from vinledger.llm.tokens import count_tokens
from vinledger.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from vinledger.llm.vector_links import link_vectors
from vinledger.llm.web_archive import read_archives, write_archives
from vinledger.session import work_dir

#: Score from which a document counts as toxic.
TOXIC_FROM = 0.7


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(table(spark, tables_dir, "pages"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.95."""
    return link_vectors(table(spark, tables_dir, "embeddings"), min_cosine=0.95)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes of each document."""
    return mix_sources(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of each document."""
    return judge_quality(table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return link_documents(table(spark, tables_dir, "documents"), words=3, percent=90)


def section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document; TOKENIZER_DIR names the vocabulary folder."""
    return count_tokens(table(spark, tables_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignment of all documents to training sequences of 2,048 words."""
    return pack_documents(table(spark, tables_dir, "documents"), capacity=2048)


def held_out(doc_id: Column) -> Column:
    """A third of the documents, whose labels are never learnt from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1


def labelled_lexicon(documents: DataFrame, labels: DataFrame) -> Lexicon:
    """Toxicity lexicon learnt from the labels that aren't held out."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return learn_lexicon(documents.select("doc_id", "text").join(known, "doc_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and prediction of each document."""
    documents = table(spark, tables_dir, "documents")
    lexicon = labelled_lexicon(documents, table(spark, tables_dir, "labels"))
    return score_toxicity(documents, lexicon).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return scan_licenses(table(spark, tables_dir, "documents"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier one holds."""
    return remove_repeats(table(spark, tables_dir, "documents"), window=50).drop("rest")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), top=50)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page written to WARC archives, as read back from them."""
    path = work_dir(spark, "web-archive")
    write_archives(table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
