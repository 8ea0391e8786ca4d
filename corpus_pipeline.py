"""From raw documents to token ids: the stages of a training corpus.

Each stage takes ``(spark, docs, root)``, where ``docs`` is all that its
predecessor kept and ``root`` the folder of the source tables, and returns the
columns of ``documents``; the last returns token ids.  ``run`` writes every
stage's result to the shared checkpoint folder and goes on from there, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revlens.llm.line_dedup import drop_repeated_lines
from revlens.llm.mixing import mix_sources, repeat_documents
from revlens.llm.queries import training_labels
from revlens.llm.simhash import drop_near_duplicates
from revlens.llm.texts import read_documents
from revlens.llm.toxicity import drop_toxic, fit_toxicity
from revlens.llm.word_bpe import encode_words
from revlens.plans.snapshots import publish


def without_toxic_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that a model trained on the labelled ones calls toxic."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, root)))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out every line that an earlier line repeats, exactly or but for an edit."""
    return drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    return drop_near_duplicates(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out or repeat documents until the sources have their target weights."""
    return repeat_documents(docs, mix_sources(docs))


def as_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them."""
    return encode_words(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_by_source),
    ("encoding", as_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
