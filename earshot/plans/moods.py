"""Jobs that analyse audio, render feature images and train a mood classifier on them.

Audio is read from ``files`` if given, otherwise from the ``audio_files`` table. A file named ``<number>.wav`` uses that
number as its clip id; any other file uses the hash of its path. The mood is the name of the parent directory. Clips
that are not complete WAV files with samples are counted and written to ``audio_refused`` with a rejection reason.
"""

from functools import partial

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_extract, xxhash64

from earshot import folders
from earshot.functions.parsing import to_integer
from earshot.operators import moods
from earshot.operators.audio import (
    IMAGE_KINDS,
    split_recordings,
    render_audio_images,
    estimate_tempos,
)
from earshot.operators.metrics import is_in_top_k
from earshot.scratch import materialize, materialize_with_aggregates
from earshot.session import run_concurrently
from earshot.sources.output import Output
from earshot.sources.records import read_records, write_records
from earshot.sources.tables import read_table

_SPLITS = ("train", "test")
# Aggregates for the number of labels and the number of training clips.
_SIZE_AGGREGATES = ("coalesce(max(label) + 1, 0)", "count_if(split_name = 'train')")


def _load_excerpts(output: Output, data_dir: str, files: str | None) -> DataFrame:
    if files:
        file_id = to_integer(regexp_extract("path", r"(?i)/([0-9]+)\.wav\z", 1))
        clip_cols = coalesce(file_id, xxhash64("path")).alias("clip_id"), expr(
            "split_part(path, '/', -2) as mood"
        )
        binary_files = output.spark.read.load(
            files, "binaryFile", recursiveFileLookup=True
        )
        recordings = binary_files.select(
            *clip_cols, "path", col("content").alias("audio")
        )
    else:
        recordings = read_table(output.spark, data_dir, "audio_files")
    clips, (excerpts, rejected) = run_concurrently(
        output.spark,
        lambda: output.table(
            "audio_clips", recordings.drop("audio"), unique=[["clip_id"]]
        ),
        lambda: split_recordings(recordings),
    )
    output.report(
        "audio_load",
        n_clips=clips.count(),
        n_refused=output.table("audio_refused", rejected).count(),
    )
    return excerpts


def audio_feature_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Render spectrum, pitch and tempo images for each audio file and write one table per image kind."""
    output = Output(spark, out_dir)
    images = materialize(render_audio_images(_load_excerpts(output, data_dir, files)))

    def write_images(kind: str) -> None:
        output.table(
            f"{kind}_pictures",
            images.filter(col("picture_kind") == kind).drop("picture_kind"),
        )

    run_concurrently(spark, *[partial(write_images, kind) for kind in IMAGE_KINDS])
    return images


def audio_tempo_estimate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Compute each audio file's duration and tempo in BPM. The tempo is null if no periodicity is detected."""
    return estimate_tempos(_load_excerpts(Output(spark, out_dir), data_dir, files))


def _write_mood_records(output: Output, clips: DataFrame) -> DataFrame:
    """Label the clips, write their records to a new ``mood_records`` run and return the clips with their records."""
    clips, labels = moods.label_and_split_clips(clips)
    mood_names = [
        row.mood for row in labels.orderBy("label").take(moods.MAX_LABELS + 1)
    ]
    if len(mood_names) > moods.MAX_LABELS:
        raise ValueError(
            f"a label is one byte, so there can be at most {moods.MAX_LABELS} moods"
        )
    record_col = moods.encode_record(col("label"), "pixels").alias("record_bytes")
    records = materialize(
        clips.select("clip_id", "mood", "label", "split_name", record_col)
    )
    run_dir = output.new_run("mood_records")

    def write_split(name: str) -> int:
        split_records = records.filter(col("split_name") == name).select("record_bytes")
        return write_records(split_records, f"{run_dir}/{name}")

    n_train, n_test = run_concurrently(
        output.spark, *[partial(write_split, name) for name in _SPLITS]
    )
    folders.mark_complete(output.spark, run_dir)
    output.report("mood_records", moods=mood_names, n_train=n_train, n_test=n_test)
    return records


def mood_records_pack(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label-encode the moods and write the labelled images as files of fixed-length binary records.

    Each run writes a numbered directory under ``mood_records``, which supersedes the previous one once complete.
    """
    return _write_mood_records(
        Output(spark, out_dir), read_table(spark, data_dir, "mood_clips")
    )


def mood_records_standardize(
    spark: SparkSession, data_dir: str, records_dir: str | None = None
) -> DataFrame:
    """Read the binary records and standardise each image by its own mean and standard deviation.

    ``records_dir`` is an output directory of ``mood_records_pack``. If it is omitted, that job runs first.
    """
    records_output = Output(spark, records_dir)
    if not records_dir:
        mood_records_pack(spark, data_dir, records_output.folder)
    run_dir = records_output.last_run("mood_records")

    def read_split(name: str) -> DataFrame:
        records = read_records(spark, f"{run_dir}/{name}", moods.RECORD_BYTES)
        return records.withColumn("split_name", lit(name))

    train, test = run_concurrently(
        spark, *[partial(read_split, name) for name in _SPLITS]
    )
    image_col = moods.standardize_pixels(moods.decode_record_pixels("record")).alias(
        "picture"
    )
    label_col = moods.decode_record_label("record").alias("label")
    standardized = train.unionByName(test).select("split_name", label_col, image_col)
    return standardized.select("split_name", "label", "picture.*")


def _train_classifier(output: Output, train: DataFrame, n_labels: int) -> None:
    """Fit a classifier on the ``label`` and ``features`` columns and save it as ``mood_model``."""
    model = moods.fit_classifier(train, n_labels)
    iterations = model.summary.totalIterations
    output.report(
        "mood_training",
        iterations=iterations,
        has_converged=iterations < model.getMaxIter(),
    )
    with folders.replacing(output.spark, output.path("mood_model")) as staging_dir:
        model.save(staging_dir)
        folders.mark_complete(output.spark, staging_dir)


def _evaluate_classifier(
    output: Output, clips: DataFrame, n_labels: int, is_trained: bool
) -> DataFrame:
    """Replace ``features`` with the saved model's ``scores`` and a top-3 ``hit``. Scores are uniform if untrained."""
    if is_trained:
        scored = moods.with_scores(
            clips, LogisticRegressionModel.load(output.path("mood_model")), n_labels
        )
    else:
        scored = clips.selectExpr(
            "*", f"array_repeat(try_divide(1d, {n_labels}), {n_labels}) as scores"
        )
    evaluated = scored.withColumn(
        "hit", is_in_top_k(col("scores"), col("label"), 3)
    ).drop("features")
    evaluated, hit_rate = materialize_with_aggregates(
        evaluated, "avg(if(split_name = 'test', double(hit), null))"
    )
    output.report("mood_accuracy", top_3_hit_rate=hit_rate)
    return evaluated


def mood_classifier_top3(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a mood classifier on the images and measure its top-3 accuracy."""
    clips, _ = moods.label_and_split_clips(read_table(spark, data_dir, "mood_clips"))
    featurized = clips.select(
        "clip_id",
        "label",
        "split_name",
        moods.compute_band_profile("pixels").alias("features"),
    )
    featurized, n_labels, n_train = materialize_with_aggregates(
        featurized, *_SIZE_AGGREGATES
    )
    output = Output(spark, out_dir)
    if n_train:
        _train_classifier(output, featurized.filter("split_name = 'train'"), n_labels)
    return _evaluate_classifier(output, featurized, n_labels, n_train > 0)


def audio_to_moods(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
    pictures: str = "pitch",
) -> DataFrame:
    """Run the full audio pipeline: render images, write records, train a mood classifier and measure top-3 accuracy.

    ``pictures`` is 'pitch', 'tempo' or 'spectrum'. Records, model and reports are written to ``<pictures>_moods``.
    Training reads only the train files. A rerun with the same ``out_dir`` resumes after the last completed stage.
    """
    if pictures not in IMAGE_KINDS:
        raise ValueError(f"pictures must be one of {', '.join(IMAGE_KINDS)}")
    shared_output = Output(spark, out_dir)
    output = Output(spark, shared_output.path(f"{pictures}_moods"))
    if not shared_output.has(f"{pictures}_pictures"):
        audio_feature_images(spark, data_dir, shared_output.folder, files)
    clip_images = shared_output.read(f"{pictures}_pictures").join(
        shared_output.read("audio_clips"), "clip_id"
    )
    packed = output.stage(
        "packed_clips", lambda: _write_mood_records(output, clip_images)
    )
    n_labels, n_train = packed.selectExpr(*_SIZE_AGGREGATES).first()
    if n_train and not output.has("mood_model"):
        records = read_records(
            spark, f"{output.last_run('mood_records')}/train", moods.RECORD_BYTES
        )
        features = moods.compute_band_profile(
            moods.decode_record_pixels("record")
        ).alias("features")
        _train_classifier(
            output,
            materialize(
                records.select(
                    moods.decode_record_label("record").alias("label"), features
                )
            ),
            n_labels,
        )
    clips = packed.withColumn(
        "pixels", moods.decode_record_pixels("record_bytes")
    ).drop("record_bytes")
    featurized = clips.withColumn("features", moods.compute_band_profile("pixels"))
    return output.stage(
        "guesses",
        lambda: _evaluate_classifier(output, featurized, n_labels, n_train > 0),
    )
