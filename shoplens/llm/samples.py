"""Bounded samples of labelled documents, and filters by what is learned from them."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def remainder(doc_id: Column, parts: int) -> Column:
    """A stable part number of a document: CRC-32 of the id's text modulo ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def pick_per_class(labelled: DataFrame, per_class: int) -> dict[int, object]:
    """Ids and classes of at most ``per_class`` documents of each class.

    ``labelled`` has (doc_id, label); rows without either are left out. The choice
    depends only on the ids' hashes, so it is the same in every run.

    The smallest hashes of a class are chosen. Of a large class only rows under a limit
    that about twice as many pass are ranked, so no task has to rank the whole class.
    """
    labelled, draw = labelled.select("doc_id", "label").dropna(), F.xxhash64("doc_id")
    near = F.lit(False)
    for row in labelled.groupBy("label").count().collect():
        share = min(1.0, (2 * per_class + 100) / row["count"])
        near |= (F.col("label") == row.label) & (draw <= min(2**63 - 1, int(2**64 * share) - 2**63))
    order = Window.partitionBy("label").orderBy(draw, "doc_id")
    chosen = (labelled.filter(near).withColumn("place", F.row_number().over(order))
              .filter(F.col("place") <= per_class))
    return {row.doc_id: row.label for row in chosen.orderBy("label", "place").collect()}


def fit_on_sample(docs: DataFrame, labelled: DataFrame, per_class: int, max_chars: int, fit: Callable[[list[str], list], object]) -> object:
    """What ``fit`` makes of the texts and classes of a class-balanced sample.

    Only texts of at most ``max_chars`` characters are used, so the one task that fits holds
    no more than classes * per_class * max_chars characters. The driver gets only the model.
    """
    classes = pick_per_class(labelled, per_class)
    sample = docs.filter(F.col("doc_id").isin(list(classes)) & F.col("text").isNotNull()
                         & (F.length("text") <= max_chars)).select("doc_id", "text").dropDuplicates(["doc_id"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = sorted((row for batch in batches for row in zip(batch["doc_id"].tolist(), batch["text"].tolist(), strict=True)))
        yield pd.DataFrame({"model": [pickle.dumps(fit([text for _, text in rows], [classes[doc_id] for doc_id, _ in rows]))]})

    fitted = sample.repartition(1).mapInPandas(run, "model binary").first()
    return pickle.loads(fitted.model) if fitted else fit([], [])


def filter_texts(docs: DataFrame, keep: Callable[[list[str | None]], np.ndarray]) -> DataFrame:
    """The rows whose text ``keep`` accepts, with all their columns.

    Each row is judged where it is read, whatever its id, so nothing is shuffled or joined.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(np.asarray(keep(batch.column(at).to_pylist()), dtype=bool)))

    at = docs.columns.index("text")
    return docs.mapInArrow(judge, docs.schema)
