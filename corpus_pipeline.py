"""The training-data pipeline: from raw documents to encoded text.

``STAGES`` lists the steps in order. Each takes the session, the documents that its
predecessor kept and the tables folder, and returns a DataFrame: documents with the same
columns for all but the last, which returns their SentencePiece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termgrove.llm.decontaminate import drop_contaminated
from termgrove.llm.jaccard_join import drop_similar
from termgrove.llm.line_dedup import drop_repeated_lines
from termgrove.llm.sentence_pieces import encode_documents, model_file
from termgrove.llm.toxicity import drop_toxic
from termgrove.session import fresh_work_path
from termgrove.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model learned from the folder's labels predicts to be toxic."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of texts that three documents or more share, but for one; drop documents that this empties."""
    return drop_repeated_lines(docs, drop_emptied=True)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return drop_similar(docs)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the folder's benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left: SentencePiece ids, and the bytes of the text that each came from."""
    return encode_documents(docs, model_file(None))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", cut_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_similar),
    ("benchmark_decontamination", reject_contaminated),
    ("sentencepiece_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder.

    Every stage's result is written to the shared work folder and read again, so a lost
    executor never sets the run back by more than one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_work_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
