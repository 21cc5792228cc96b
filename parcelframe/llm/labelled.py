"""A bounded sample of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.corpus import doc_texts, remainder, stored

FOLDS = 5


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept for evaluation; no label of such a document is ever read."""
    return remainder(doc_id, FOLDS) == 0


def labelled_sample(spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text``, ``label`` (0 or 1) and ``fold`` of at most ``rows`` training documents, chosen by hash.

    ``label`` names the column of ``labels``. Rows without a label are left out; of repeated labels
    of a document the largest counts. The chosen ids are few by construction and are broadcast.
    """
    chosen = (labels.where(F.col(label).isNotNull() & ~held_out()).groupBy("doc_id")
              .agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return stored(spark, doc_texts(docs).join(F.broadcast(chosen), "doc_id")
                  .select("text", "label", remainder("doc_id", FOLDS).alias("fold")), "labelled")
