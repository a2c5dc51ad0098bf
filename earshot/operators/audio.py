"""Render spectrograms, chromagrams and tempograms of audio recordings, and estimate their tempo.

Recordings are split into excerpts that are analysed in parallel, so an hour-long recording does not become a
straggler task. Each excerpt produces partial sums, either per overlapping image column or per onset lag.
Spark aggregates these, then normalises and colours each image or detects the beat.
"""

import io
import wave
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    log10,
    lpad,
    transform,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from earshot.functions import sound
from earshot.functions.lists import collect_ordered_list
from earshot.functions.matrices import from_matrix
from earshot.functions.vectors import elementwise_sum
from earshot.operators.moods import COLUMNS, ROWS
from earshot.scratch import materialize
from earshot.session import configured, get_parallelism, spread

IMAGE_KINDS = ("spectrum", "pitch", "tempo")

_EXCERPT_SECONDS = 30
_DYNAMIC_RANGE_DB = 80
# Approximate number of image columns aggregated per task.
_TASK_COLUMNS = 40_000
# Number of onset autocorrelation lags, in frames (2.3 seconds). Each tempogram row spans two lags.
_LAGS = 2 * ROWS
_MAX_BPM = 300
# Multiples of the beat period also peak, so pick the shortest lag that reaches this fraction of the highest peak.
_BEAT_SHARE = 0.6

# Spark reads thousands of rows per batch regardless of row size, which for audio would be gigabytes per task.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Similarly, Parquet writes at least 100 rows by default before checking whether a page or row group is full.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
    "parquet.block.size": str(8 << 20),
}

_EXCERPT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("clip_id", "start", "total", "rate"), pa.int64()),
        "pcm": pa.binary(),
        "reason": pa.string(),
    }
)


def split_recordings(
    recordings: DataFrame, excerpt_seconds: float = _EXCERPT_SECONDS
) -> tuple[DataFrame, DataFrame]:
    """Split recordings (``clip_id``, ``audio``) into mono excerpts. Also return rejected clips with a ``reason``.

    ``audio`` must be a complete integer PCM WAV file, with any sample width, sample rate and channel count.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for clip_id, audio in zip(batch["clip_id"].to_pylist(), batch["audio"]):
                for row in _decode_excerpts(audio.as_py(), excerpt_seconds):
                    yield pa.RecordBatch.from_pylist(
                        [{"clip_id": clip_id, **row}], _EXCERPT_SCHEMA
                    )

    with configured(recordings.sparkSession, _SMALL_BATCH_CONF | _SMALL_PAGE_OPTIONS):
        decoded = materialize(
            recordings.select("clip_id", "audio").mapInArrow(
                split_batches, from_arrow_schema(_EXCERPT_SCHEMA)
            )
        )
    return decoded.where("reason is null").drop("reason"), decoded.where(
        "reason is not null"
    ).select("clip_id", "reason")


def render_audio_images(excerpts: DataFrame) -> DataFrame:
    """Return one row of ``pixels`` per ``clip_id`` and ``picture_kind``, using a black-red-yellow-white colour map.

    Image columns divide the clip into equal time intervals. Rows show mel band levels in decibels up to 8,000 Hz
    (spectrum), pitch classes from C upwards normalised per column (pitch), or onset autocorrelation at lags of up to
    2.3 seconds (tempo). Silence is black.
    """
    kind = get(lit(list(IMAGE_KINDS)), "kind_no").alias("picture_kind")
    overall_peak = F.max(array_max("cells")).over(
        Window.partitionBy("clip_id", "picture_kind")
    )
    row_major = f"transform(sequence(0, {ROWS * COLUMNS - 1}), n -> by_column[n % {COLUMNS}][int(n div {COLUMNS})])"
    partial_sums = _analyse_excerpts(
        excerpts,
        _column_contributions,
        "kind_no int, column_no bigint, cells array<float>",
    )
    # Few rows share a grouping key, so map-side aggregation would need a buffer for almost every row. Repartition first.
    num_partitions = max(
        1 + partial_sums.count() // _TASK_COLUMNS,
        get_parallelism(excerpts.sparkSession),
    )
    return (
        partial_sums.select("clip_id", kind, "column_no", "cells")
        .repartition(num_partitions, "clip_id", "picture_kind")
        .groupBy("clip_id", "picture_kind", "column_no")
        .agg(elementwise_sum("cells", ROWS).alias("cells"))
        .withColumn(
            "peak",
            when(col("picture_kind") == "pitch", array_max("cells")).otherwise(
                overall_peak
            ),
        )
        .withColumn("colours", transform(transform("cells", _brightness), _colour))
        .groupBy("clip_id", "picture_kind")
        .agg(collect_ordered_list("colours", "column_no").alias("by_column"))
        .selectExpr(
            "clip_id",
            "picture_kind",
            f"transform(array(by_column), by_column -> {row_major})[0] as colours",
        )
        .selectExpr(
            "clip_id", "picture_kind", "unhex(array_join(colours, '')) as pixels"
        )
    )


def estimate_tempos(excerpts: DataFrame) -> DataFrame:
    """Return ``duration_seconds`` and the estimated ``tempo_bpm`` (26 to 300) for each ``clip_id``.

    The beat period is the first strong peak of the onset autocorrelation over the whole clip, refined by parabolic
    interpolation. The tempo is null if there are no recurring onsets, e.g. for silence.
    """

    def compute_autocorrelation(excerpt: dict) -> dict:
        onsets = sound.onset_strength(
            sound.compute_spectra(excerpt["pcm"], excerpt["rate"])[0]
        )
        sums = sound.onset_lag_products(onsets - onsets.mean(), _LAGS).sum(
            axis=0, keepdims=True
        )
        return {
            "duration_seconds": [excerpt["total"] / excerpt["rate"]],
            "echo": from_matrix(sums),
        }

    lags = f"sequence({round(60 / _MAX_BPM / sound.HOP)}, {_LAGS - 2})"
    is_peak = "echo[n] > greatest(echo[n - 1], 0) and echo[n] >= echo[n + 1]"
    interpolated_lag = "n + (echo[n + 1] - echo[n - 1]) / (2 * (echo[n] - echo[n - 1] + (echo[n] - echo[n + 1])))"
    # A beat period between two lags splits its peak across both, so add the larger neighbour to the height.
    peak = f"struct({interpolated_lag} as lag, echo[n] + greatest(echo[n - 1], echo[n + 1], 0) as height)"
    beat_lag = f"get(filter(peaks, peak -> peak.height >= {_BEAT_SHARE}d * array_max(peaks.height)), 0).lag"
    return (
        _analyse_excerpts(
            excerpts,
            compute_autocorrelation,
            "duration_seconds double, echo array<float>",
        )
        .groupBy("clip_id", "duration_seconds")
        .agg(elementwise_sum("echo", _LAGS).alias("echo"))
        .withColumn(
            "peaks", expr(f"transform(filter({lags}, n -> {is_peak}), n -> {peak})")
        )
        .selectExpr(
            "clip_id",
            "duration_seconds",
            f"60 / ({beat_lag} * {sound.HOP}d) as tempo_bpm",
        )
    )


def _analyse_excerpts(
    excerpts: DataFrame, analyse: Callable[[dict], dict], schema: str
) -> DataFrame:
    """Apply ``analyse`` to each excerpt and materialize the resulting rows with their ``clip_id``."""

    def analyse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for excerpt in (
                batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))
            ):
                result = pa.record_batch(analyse(excerpt))
                yield result.append_column(
                    "clip_id", pa.repeat(excerpt["clip_id"], len(result))
                )

    with configured(excerpts.sparkSession, _SMALL_BATCH_CONF):
        return materialize(
            spread(excerpts, "clip_id", "start").mapInArrow(
                analyse_batches, f"{schema}, clip_id bigint"
            )
        )


def _brightness(value: Column) -> Column:
    """Scale a cell relative to ``peak`` to a total RGB brightness (0 to 765). Spectrograms use a decibel scale."""
    ratio = zeroifnull(try_divide(value, "peak"))
    db_scaled = greatest(1 + 10 * log10(ratio) / _DYNAMIC_RANGE_DB, lit(0.0))
    return (
        3 * 255 * when(col("picture_kind") == "spectrum", db_scaled).otherwise(ratio)
    ).cast("int")


def _colour(brightness: Column) -> Column:
    """Map brightness to a hex RGB colour, saturating red first, then green, then blue."""
    red, green, blue = (
        greatest(least(brightness - 255 * n, lit(255)), lit(0)) for n in range(3)
    )
    return lpad(F.hex((red * 256 + green) * 256 + blue), 6, "0")


def _decode_excerpts(audio: bytes | None, seconds: float) -> Iterator[dict]:
    stream = io.BytesIO(audio or b"")
    try:
        reader = wave.open(stream)
    except (wave.Error, EOFError, RuntimeError):
        yield {"reason": "no WAV file of integer samples" if audio else "no audio"}
        return
    channels, sample_width, rate, num_frames, *_ = reader.getparams()
    if not num_frames or rate * sound.HOP < 1:
        yield {"reason": "too few samples"}
    elif len(audio) - stream.tell() < num_frames * channels * sample_width:
        yield {"reason": "cut off"}
    else:
        for start in range(0, num_frames, int(rate * seconds)):
            samples = np.frombuffer(
                reader.readframes(int(rate * seconds)), np.uint8
            ).reshape(-1, channels, sample_width)
            # 8-bit samples are unsigned. For wider samples, keep the two most significant bytes.
            values = (
                256 * (samples - 128.0)
                if sample_width == 1
                else samples[:, :, -2:].copy().view("<i2")
            )
            yield {
                "start": start,
                "total": num_frames,
                "rate": rate,
                "pcm": values.mean(axis=1).astype("<i2").tobytes(),
            }


def _column_contributions(excerpt: dict) -> dict:
    """Compute an excerpt's partial column sums for all three images, weighting frames by overlap with each column."""
    mel_bands, chroma = sound.compute_spectra(excerpt["pcm"], excerpt["rate"])
    frames = np.arange(len(mel_bands))
    window_mask = (np.abs(frames[:, None] - frames) <= _LAGS).astype("f4")
    tempo = (
        window_mask
        @ sound.onset_lag_products(sound.onset_strength(mel_bands), _LAGS)[:, 1::2]
    )
    pitch = chroma[
        :, (sound.PITCH_CLASSES * (np.arange(ROWS) + 0.5) / ROWS).astype(int)
    ]
    starts = np.append(
        np.maximum(frames - 0.5, 0) * excerpt["rate"] * sound.HOP,
        len(excerpt["pcm"]) // 2,
    )
    edges = (excerpt["start"] + starts) * COLUMNS / excerpt["total"]
    overlaps = np.diff(np.clip(edges - np.arange(COLUMNS)[:, None], 0, 1)).astype("f4")
    columns = np.flatnonzero(overlaps.any(axis=1))
    return {
        "kind_no": np.repeat(np.arange(len(IMAGE_KINDS), dtype=np.int32), len(columns)),
        "column_no": np.tile(columns, len(IMAGE_KINDS)),
        "cells": from_matrix(
            np.vstack(
                [overlaps[columns] @ values for values in (mel_bands, pitch, tempo)]
            )
        ),
    }
