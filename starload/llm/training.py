"""Size-limited sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.rows import wrap_rows
from starload.operators.joins import attach


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``text`` and a 0/1 ``label`` for the ``max_rows`` labelled ids with the lowest ``draw``.

    ``draw`` is a hash of the id, so the sample is independent of input partitioning and order. Null
    ids, null labels and ids with conflicting labels are dropped. One text is kept per id.
    """
    label = (F.col(label_column).cast("int") != 0).cast("int")
    sampled_labels = (
        labels.select(
            F.col(id_column).cast("long").alias("doc_id"), label.alias("given")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("given").alias("label"), F.max("given").alias("highest"))
        .filter("label = highest")
        .select("doc_id", "label", F.xxhash64("doc_id").alias("draw"))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = attach(
        wrap_rows(documents, id_column, text_column),
        F.broadcast(sampled_labels),
        "doc_id",
    )
    return texts.groupBy("draw", "label").agg(F.max("text").alias("text"))
