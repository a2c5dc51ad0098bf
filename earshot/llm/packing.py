"""Pack documents into fixed-length training sequences with little padding and no unnecessary splits.

Packing is solved as a cutting-stock problem over the histogram of chunk lengths. Each chunk is then assigned to a
sequence by its rank among chunks of the same length. A document is split only if it exceeds the sequence length, or
if no plan could fill the sequences otherwise.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    when,
    zeroifnull,
)

from earshot.functions.matrices import concat_ranges
from earshot.llm.cutting_plans import Plan, plan_with_cuts
from earshot.llm.token_ids import TokenEncoder
from earshot.llm.tokens import iter_slices
from earshot.llm.totals import Batches
from earshot.operators.ordering import with_position
from earshot.scratch import materialize
from earshot.session import create_small_dataframe

CAPACITY = 2048

_SLICE_BYTES = 4 << 20
_ID_BYTES = 4


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_json: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id`` and split the token ids into full-length chunks plus a remainder.

    Returns doc_id, start, length, doc_tokens and ids (binary, little-endian unsigned 32-bit). A null or empty
    text yields one chunk containing only the EOS token. Every row is processed, including duplicates and rows with
    a null id. Other columns are ignored.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(batches: Batches) -> Batches:
        encoder = None
        for batch in batches:
            encoder = encoder or TokenEncoder(tokenizer_bc.value)
            offset = 0
            for texts in iter_slices(batch["text"], _SLICE_BYTES):
                yield _pieces(
                    batch["doc_id"][offset : offset + len(texts)],
                    encoder.encode(texts),
                    eos_id,
                    capacity,
                )
                offset += len(texts)

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_partition, schema
    )


def _pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, eos_id: int, capacity: int
) -> pa.RecordBatch:
    token_counts = token_ids.value_lengths().to_numpy().astype(np.int64)
    flat_ids = np.insert(
        token_ids.flatten().to_numpy(), np.cumsum(token_counts), eos_id
    ).astype("<u4", copy=False)
    chunk_counts = token_counts // capacity + 1
    doc_idx = np.repeat(np.arange(len(token_counts)), chunk_counts)
    starts = capacity * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    doc_tokens = token_counts[doc_idx] + 1
    lengths = np.minimum(doc_tokens - starts, capacity)
    offsets = (_ID_BYTES * np.append(0, np.cumsum(lengths))).astype(np.int32)
    ids = pa.Array.from_buffers(
        pa.binary(), len(doc_idx), [None, pa.py_buffer(offsets), pa.py_buffer(flat_ids)]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens,
            "ids": ids,
        }
    )


def place_chunks(
    chunks: DataFrame, capacity: int = CAPACITY, max_classes: int = 256
) -> DataFrame:
    """Assign each chunk (doc_id, start, length) a zero-based sequence_id and an offset within that sequence.

    The linear program has one constraint per distinct length; beyond ``max_classes``, the rarest lengths are rounded
    up. Chunks of equal length are ranked by doc_id and start, so the result is deterministic. Duplicate rows are all
    placed, and ranking is distributed across tasks even when lengths are skewed. Other columns pass through, but
    existing sequence_id and offset columns are replaced. Empty input returns no rows. Raises ValueError if a length
    is not between 1 and ``capacity``.
    """
    materialized, histogram = _materialize_with_histogram(chunks, capacity)
    return _apply_packing_plan(materialized, Plan.of(histogram, capacity, max_classes))


def pack_chunks(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    max_classes: int = 256,
    max_padding: float = 0.01,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Place chunks with ``ids`` like ``place_chunks``, splitting some further if padding would exceed ``max_padding``.

    ``transform`` is applied to the final chunks before they are materialised and placed, e.g. to replace their ids
    with a checksum. The chunks are computed once, or twice if further splits are needed.
    """
    materialized, histogram = _materialize_with_histogram(transform(chunks), capacity)
    plan, cuts = plan_with_cuts(histogram, capacity, max_classes, max_padding)
    return _apply_packing_plan(
        (
            _with_serial_ids(transform(_split_chunks(chunks, cuts)))
            if cuts
            else materialized
        ),
        plan,
    )


def _split_chunks(chunks: DataFrame, cuts: Mapping[int, Sequence[int]]) -> DataFrame:
    """Split each chunk whose length is a key of ``cuts`` into sub-chunks of the given lengths."""
    rows = [
        (length, *part)
        for length, sizes in cuts.items()
        for part in zip(accumulate(sizes, initial=0), sizes)
    ]
    splits = create_small_dataframe(
        chunks.sparkSession, rows, "length bigint, _skipped int, _kept int"
    )
    updated_columns = {
        "start": expr("start + zeroifnull(_skipped)"),
        "length": coalesce("_kept", "length"),
        "ids": expr(
            f"coalesce(substring(ids, {_ID_BYTES} * _skipped + 1, {_ID_BYTES} * _kept), ids)"
        ),
    }
    return (
        chunks.join(broadcast(splits), "length", "left")
        .withColumns(updated_columns)
        .select(chunks.columns)
    )


def _with_serial_ids(chunks: DataFrame) -> DataFrame:
    unplaced = chunks.drop("sequence_id", "offset")
    return materialize(
        unplaced.select(
            monotonically_increasing_id().alias("serial"), struct("*").alias("piece")
        )
    )


def _materialize_with_histogram(
    chunks: DataFrame, capacity: int
) -> tuple[DataFrame, dict[int, int]]:
    """Materialise the chunks and return them with a histogram of their lengths."""
    df = _with_serial_ids(chunks)
    length = expr(f"if(piece.length between 1 and {capacity}, piece.length, 0)")
    if 0 in (histogram := dict(df.groupBy(length).count().collect())):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    return df, histogram


def _apply_packing_plan(chunks: DataFrame, plan: Plan) -> DataFrame:
    keys = chunks.select("serial", "piece.doc_id", "piece.start", "piece.length")
    schema = "room bigint, first_rank bigint, last_rank bigint, first_sequence bigint, per_sequence bigint"
    runs = create_small_dataframe(chunks.sparkSession, plan.runs(), schema)
    length_classes = create_small_dataframe(
        chunks.sparkSession, plan.classes(), "length bigint, room bigint"
    )

    offset_window = (
        Window.partitionBy("sequence_id")
        .orderBy(desc("rank"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placements = (
        with_position(keys, ["length", "doc_id", "start", "serial"], "rank")
        .join(broadcast(length_classes), "length")
        .join(broadcast(runs), "room")
        .filter("rank between first_rank and last_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
        )
        .select(
            "serial",
            "sequence_id",
            zeroifnull(F.sum("length").over(offset_window)).alias("offset"),
        )
    )
    return chunks.join(placements, "serial").select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    placed_chunks: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence: sequence_id, ids, and the doc_id, start, offset and length of each chunk.

    The token ids are padded to ``capacity`` unless the token count is a power of two.
    """
    sorted_chunks = array_sort(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    unpadded = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded = rpad(
        unpadded, capacity * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    sequences = placed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    ids = when(bit_count(F.length(unpadded)) == 1, unpadded).otherwise(padded)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )
