"""Mood classification of spectrogram images. Images are stored as bytes in row, column, channel (HWC) order."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, expr, lpad, regexp_replace, unhex

from earshot.functions.matrices import from_bytes, from_matrix, to_bytes
from earshot.operators.ids import number_sorted
from earshot.operators.splits import first_row_holdout

ROWS, COLUMNS, CHANNELS = 50, 50, 3
IMAGE_BYTES = ROWS * COLUMNS * CHANNELS

# A record is one label byte followed by the image in channels-first (CHW) order.
RECORD_BYTES = 1 + IMAGE_BYTES
MAX_LABELS = 256

_IMAGE_BATCH_SIZE = 256


def label_and_split_clips(clips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid clips with ``label`` and ``split_name`` added, and the mood-to-label mapping.

    Labels index the moods alphabetically. Each mood's first clip is held out for testing.
    """
    trimmed = clips.withColumn("mood", regexp_replace("mood", r"\s+\z", ""))
    valid_clips = trimmed.filter(f"mood != '' and length(pixels) = {IMAGE_BYTES}")
    mood_labels = number_sorted(valid_clips, "mood").selectExpr(
        "raw_id as mood", "int(id_index) as label"
    )
    return (
        first_row_holdout(valid_clips, "mood", ["clip_id"], "clip_id").join(
            mood_labels, "mood"
        ),
        mood_labels,
    )


def _map_image_batches(
    func: Callable[[np.ndarray], pa.Array], return_type: str, binary_col: Column | str
) -> Column:
    """Apply ``func`` to a binary column in small batches, each passed as a byte matrix with one row per value."""

    @arrow_udf(return_type)
    def apply_in_batches(values: pa.Array) -> pa.Array:
        offsets = range(0, len(values), _IMAGE_BATCH_SIZE)
        return pa.concat_arrays(
            [
                func(from_bytes(values.slice(offset, _IMAGE_BATCH_SIZE)))
                for offset in offsets
            ]
        )

    return apply_in_batches(binary_col)


def encode_record(label: Column, pixels: Column | str) -> Column:
    """Encode a label and an image as one binary record."""

    def to_channels_first(images: np.ndarray) -> pa.Array:
        return to_bytes(images.reshape(len(images), -1, CHANNELS).transpose(0, 2, 1))

    return concat(
        unhex(lpad(F.hex(label), 2, "0")),
        _map_image_batches(to_channels_first, "binary", pixels),
    )


def decode_record_label(record_col: str) -> Column:
    """Extract the label from a binary record."""
    return expr(f"int(conv(hex(substring({record_col}, 1, 1)), 16, 10))")


def decode_record_pixels(record_col: str) -> Column:
    """Extract the image from a binary record, in HWC order."""

    def to_channels_last(records: np.ndarray) -> pa.Array:
        return to_bytes(
            records[:, 1:].reshape(len(records), CHANNELS, -1).transpose(0, 2, 1)
        )

    return _map_image_batches(to_channels_last, "binary", record_col)


def _standardize_images(images: np.ndarray) -> np.ndarray:
    stddevs = np.maximum(images.std(axis=1, keepdims=True), IMAGE_BYTES**-0.5)
    return (images - images.mean(axis=1, keepdims=True)) / stddevs


def standardize_pixels(pixels: Column | str) -> Column:
    """Return a struct of the image's raw ``pixel_sum`` and its standardized ``pixel_values``.

    The standardized values have mean 0 and, unless the image is constant, variance 1.
    """

    def standardize_batch(images: np.ndarray) -> pa.Array:
        fields = [
            images.sum(axis=1, dtype=np.int64),
            from_matrix(_standardize_images(images).astype(np.float32)),
        ]
        return pa.StructArray.from_arrays(fields, ["pixel_sum", "pixel_values"])

    return _map_image_batches(
        standardize_batch,
        "struct<pixel_sum: bigint, pixel_values: array<float>>",
        pixels,
    )


def compute_band_profile(pixels: Column | str) -> Column:
    """Average the standardized image over time, giving the intensity of each frequency band (row) per channel.

    Mood depends on which bands are active, not on when they are active.
    """

    def average_over_time(images: np.ndarray) -> pa.Array:
        band_means = (
            _standardize_images(images)
            .reshape(-1, ROWS, COLUMNS, CHANNELS)
            .mean(axis=2)
        )
        return from_matrix(band_means.reshape(len(images), -1))

    return array_to_vector(
        _map_image_batches(average_over_time, "array<double>", pixels)
    )


def fit_classifier(
    train: DataFrame, n_labels: int, tolerance: float = 1e-4, max_iterations: int = 500
) -> LogisticRegressionModel:
    """Fit a softmax regression of ``label`` on ``features`` with the given convergence ``tolerance``.

    Labels absent from the training data still get a score.
    """
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(n_labels, 2)}}
    estimator = LogisticRegression(
        family="multinomial", regParam=0.1, tol=tolerance, maxIter=max_iterations
    )
    return estimator.fit(train.withMetadata("label", label_metadata))


def with_scores(
    clips: DataFrame, model: LogisticRegressionModel, n_labels: int
) -> DataFrame:
    """Add ``scores``, the probability of each label."""
    scores = F.slice(vector_to_array("probability"), 1, n_labels)
    return model.transform(clips).select(*clips.columns, scores.alias("scores"))
