"""How every operator of this package reads its documents.

An operator takes any DataFrame and the names of its id and text columns.
It reads only those two, so extra columns, whatever their names, never
clash with its own; a null text counts as an empty one.
"""

from __future__ import annotations

import math
import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space; everything else belongs to a word.
WORD = r"[^\x20\x09-\x0D]+"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package, once for each application.

    Workers can then keep what is slow to load (a tokenizer, a model's tables)
    in module-level caches from one task to the next.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        folder = tempfile.mkdtemp(prefix="revlens-package-")
        context.addPyFile(shutil.make_archive(os.path.join(folder, "revlens"), "zip", os.path.dirname(package),
                                              os.path.basename(package)))
        _shipped.add(context.applicationId)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def documents_of(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns ``doc_id`` and ``text`` alone, null texts as empty ones."""
    return df.select(df[id_col].alias("doc_id"), F.coalesce(df[text_col], F.lit("")).alias("text"))


def in_blocks(df: DataFrame, id_col: str, size: int) -> Iterator[pa.Table]:
    """All rows of ``df`` on the driver, about ``size`` of them at a time; rows with the same id come together."""
    count = df.count()
    n_blocks = math.ceil(1.1 * count / size) if count > size else 1  # hashing fills blocks unevenly
    for number in range(n_blocks):
        yield df.where(F.pmod(F.xxhash64(id_col), F.lit(n_blocks)) == number).toArrow()


def map_texts(docs: DataFrame, schema: str, work: Callable[[list[str]], dict[str, list]],
              chars_at_once: int = 4_000_000) -> DataFrame:
    """Run ``work`` on groups of whole texts and put its columns beside the ids.

    A group ends once it holds ``chars_at_once`` characters, so a worker's
    memory follows its longest text, not the number of rows in a batch.
    ``schema`` lists the columns that ``work`` returns.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = pa.compute.cumulative_sum(pa.compute.binary_length(batch.column(1)).cast(pa.int64())).to_pylist()
            first = 0
            for row, end in enumerate(ends):
                if row + 1 < len(ends) and end - (ends[first - 1] if first else 0) < chars_at_once:
                    continue
                part = batch.slice(first, row + 1 - first)
                columns = work(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(c if isinstance(c := columns[n], pa.Array) else pa.array(c) for n in names)],
                    ["doc_id", *names])
                first = row + 1

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {schema}")
