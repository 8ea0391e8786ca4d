"""Reports over the ``documents`` table of a data folder, one for each operator.

Each function takes ``(spark, root)``, runs its operator over every whole text
and returns one row per document: counts and digests rather than the texts and
spans themselves, so that reports of two runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.line_dedup import line_classes
from revlens.llm.mixing import mix_sources
from revlens.llm.personal_data import PLAIN_KINDS, find_personal_data
from revlens.llm.ranked_search import build_index, search
from revlens.llm.repetition import judge_repetition
from revlens.llm.secret_scan import SHAPES, find_secrets
from revlens.llm.simhash import near_duplicates
from revlens.llm.spans import count_kind, spans_text
from revlens.llm.texts import read_documents
from revlens.llm.token_count import count_tokens
from revlens.llm.token_files import read_token_files, write_token_files
from revlens.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from revlens.llm.word_bpe import encode_words
from revlens.session import scratch_path

#: Tokens that a model reads at once; longer texts have to be cut.
CONTEXT_TOKENS = 512


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts and a digest of the plain kinds, and all spans."""
    found = find_personal_data(read_documents(spark, root))
    plain = F.filter("spans", lambda s: s["kind"].isin(*PLAIN_KINDS))
    return found.select(
        "doc_id", *(count_kind(F.col("spans"), k).alias(f"n_{k}") for k in PLAIN_KINDS),
        F.sha2(spans_text(plain), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts and a digest of the known shapes, and all spans."""
    found = find_secrets(read_documents(spark, root))
    return found.select(
        "doc_id", *(count_kind(F.col("known"), k).alias(f"n_{k}") for k in SHAPES),
        F.sha2(spans_text(F.col("known")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def _held_out(doc_id: str) -> Column:
    """A quarter of all ids, by checksum, whose labels no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels of the documents that are not held out."""
    return spark.read.parquet(f"{root}/labels.parquet").where(~_held_out("doc_id"))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict per document; ``held_out`` marks those that can test the model."""
    docs = read_documents(spark, root)
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, root)))
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count per document, with digests of the token ids and of the text decoded from them."""
    encoded = encode_words(read_documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds a model's context."""
    counted = count_tokens(read_documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts and the quality verdict per document."""
    return judge_repetition(read_documents(spark, root))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's size and target."""
    mix = mix_sources(read_documents(spark, root))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint per document and the smallest id among its near copies."""
    found = near_duplicates(read_documents(spark, root))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def line_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Lines per document that repeat an earlier line, exactly or nearly, and the documents that keep it.

    ``links`` adds up how many different lines are near the document's lines, and ``kept_in`` names
    the document itself where it keeps the first line of a class.
    """
    docs = read_documents(spark, root).select("doc_id")
    found = line_classes(read_documents(spark, root)).groupBy("doc_id").agg(
        F.count_if("repeated").alias("n_repeated"), F.sum("links").alias("links"),
        F.sort_array(F.collect_set(F.when(F.col("repeated"), F.col("line_no")))).alias("repeated_lines"), F.sort_array(F.collect_set("first_doc")).alias("kept_in"))
    nothing = {"n_repeated": F.lit(0), "links": F.lit(0), "repeated_lines": F.array().cast("array<int>"),
               "kept_in": F.array().cast("array<bigint>")}
    return docs.join(found, "doc_id", "left").select("doc_id", *(F.coalesce(c, v).alias(c) for c, v in nothing.items()))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all texts as compressed token files and read them back: place, length and checksum of each document's ids."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    index = scratch_path(spark, "search-index")
    build_index(read_documents(spark, root), index)
    return search(spark, index, spark.read.parquet(f"{root}/benchmark.parquet"))
