"""Sampling of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from earshot.functions.draws import lot


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Deterministically sample up to ``max_examples`` labelled documents as lot (a random key), label and text.

    ``labels`` has the columns doc_id and label. Labels other than 0 and 1 and rows with a null id are ignored. An id
    with both labels gets label 1, and an id with multiple texts keeps the last in sort order.
    """
    sampled_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .filter("doc_id is not null and label in (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("lot", lot("examples", seed, "doc_id"))
        .orderBy("lot")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("lot", "label").agg(F.max("text").alias("text"))
