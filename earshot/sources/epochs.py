"""Checkpoints of model parameters that let a later session resume a training run."""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, xxhash64

from earshot import folders
from earshot.operators.factors import FactorModel
from earshot.session import run_concurrently
from earshot.sources.models import (
    is_saved,
    load_factors,
    load_model,
    save_factors,
    save_model,
)


class TrainingCheckpoint(NamedTuple):
    """A snapshot of a trainer's parameters, with the cost of each completed step."""

    parameters: DataFrame
    costs: list[float]


def get_progress_path(out_dir: str | None, name: str) -> str | None:
    """Return a model's checkpoint directory, or None without ``out_dir``, since a later run could not find it."""
    return f"{out_dir}/{name}_progress" if out_dir else None


class _CheckpointStore:
    """Base checkpoint store for training runs on the given input tables, each of which must have distinct rows.

    Checkpoints are keyed by a hash of the inputs and the run's settings, so a run never resumes from one written
    for different inputs or settings. Each checkpoint replaces the previous one this store wrote for the same run.
    """

    def __init__(self, folder: str, *inputs: DataFrame):
        self._spark = inputs[0].sparkSession
        self._folder = folder
        self._input = run_concurrently(
            self._spark, *[partial(_compute_checksum, df) for df in inputs]
        )
        self._made: dict[str, folders.ScratchFolder] = {}

    def _latest_path(self, settings: Any, before: int) -> str | None:
        checkpoint_paths = folders.glob_paths(
            self._spark, f"{self._run(settings)}/epoch_*"
        )
        candidates = (
            path
            for path in reversed(checkpoint_paths)
            if path.rpartition("/")[2] < _format_epoch_name(before)
        )
        return next((path for path in candidates if is_saved(self._spark, path)), None)

    @contextmanager
    def _next_path(self, settings: Any, epochs: int) -> Iterator[str]:
        run_dir = self._run(settings)
        folder = folders.ScratchFolder(self._spark, run_dir, _format_epoch_name(epochs))
        yield folder.path
        if run_dir in self._made:
            self._made[run_dir].remove()
        self._made[run_dir] = folder

    def _run(self, settings: Any) -> str:
        return f"{self._folder}/{hashlib.sha256(repr((self._input, settings)).encode()).hexdigest()[:20]}"


class StepStore(_CheckpointStore):
    """Checkpoint store for any trainer's parameter table, which may include optimiser state."""

    def latest(self, settings: Any, before: int) -> TrainingCheckpoint | None:
        """Return the latest checkpoint with fewer than ``before`` steps, or None if there is none."""
        if (path := self._latest_path(settings, before)) is None:
            return None
        parameters, metadata = load_model(self._spark, path)
        return TrainingCheckpoint(parameters, metadata["costs"])

    def save(self, settings: Any, checkpoint: TrainingCheckpoint) -> None:
        """Save intermediate parameters as a checkpoint."""
        with self._next_path(settings, len(checkpoint.costs)) as path:
            save_model(path, checkpoint.parameters, {"costs": checkpoint.costs})


class EpochStore(_CheckpointStore):
    """Checkpoint store for given ratings and an initial model. Each checkpoint is a factor model, ready for scoring."""

    def __init__(self, folder: str, ratings: DataFrame, start: FactorModel):
        super().__init__(
            folder, ratings.select("user_id", "song_id", "rating"), start.vectors
        )

    def latest(self, settings: Any, before: int) -> FactorModel | None:
        """Return the latest model with fewer than ``before`` epochs, or None. Its ``costs`` has one entry per epoch."""
        path = self._latest_path(settings, before)
        return load_factors(self._spark, path) if path else None

    def save(self, settings: Any, model: FactorModel) -> None:
        """Save an intermediate model as a checkpoint."""
        with self._next_path(settings, len(model.settings["costs"])) as path:
            save_factors(path, model)


def _format_epoch_name(epochs: int) -> str:
    return f"epoch_{epochs:09d}"


def _compute_checksum(rows: DataFrame) -> tuple:
    """Return an order-independent checksum of the rows, which must be distinct."""
    return tuple(rows.agg(count("*"), bit_xor(xxhash64(*rows.columns))).first())
