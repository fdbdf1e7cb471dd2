"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_labels(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id`` and ``label`` of at most ``rows`` documents, up to half of each label, chosen by a hash of the id.

    Rows without a label or id are left out; of an id's differing labels the larger counts.
    """
    marks = labels.where(f"{label} is not null and doc_id is not null").groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias(label))
    order = F.xxhash64("doc_id"), "doc_id"
    return marks.where(f"{label} = 1").orderBy(*order).limit(rows // 2).union(marks.where(f"{label} = 0").orderBy(*order).limit(rows // 2))
