"""Save and load models, stored as a Parquet parameter table with settings and, if ids were indexed, id maps."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from earshot import folders
from earshot.operators.factors import FactorModel
from earshot.session import run_concurrently
from earshot.sources.bucketed import open_table, write_table

_SETTINGS_FILE = "settings.json"


def save_model(
    path: str,
    params: DataFrame,
    settings: dict[str, Any],
    id_maps: DataFrame | None = None,
    bucket_by: str | None = None,
) -> None:
    """Save a model's parameters. An existing model at ``path`` is replaced only after the new one is fully written."""
    spark = params.sparkSession
    with folders.replacing(spark, path) as staging_dir:
        write_tasks = [
            partial(write_table, params, f"{staging_dir}/parameters", bucket_by)
        ]
        if id_maps is not None:
            write_tasks.append(partial(write_table, id_maps, f"{staging_dir}/id_maps"))
        run_concurrently(spark, *write_tasks)
        folders.write_json(spark, f"{staging_dir}/{_SETTINGS_FILE}", settings)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether a complete model exists at ``path``."""
    return folders.exists(spark, f"{path}/{_SETTINGS_FILE}")


def load_model(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, Any]]:
    """Load a saved model's parameters and settings."""
    if not is_saved(spark, path):
        raise FileNotFoundError(f"there is no saved model at {path}")
    return open_table(spark, f"{path}/parameters"), folders.read_json(
        spark, f"{path}/{_SETTINGS_FILE}"
    )


def load_id_maps(spark: SparkSession, path: str) -> DataFrame | None:
    """Load the id maps saved with a model, or return None if it has none."""
    return (
        open_table(spark, f"{path}/id_maps")
        if folders.is_complete(spark, f"{path}/id_maps")
        else None
    )


def save_factors(
    path: str, model: FactorModel, id_maps: DataFrame | None = None
) -> FactorModel:
    """Save a factor model, bucketed by id so that scoring never shuffles it, and return the reloaded model."""
    save_model(
        path,
        model.vectors,
        {**model.settings, "rank": model.rank},
        id_maps,
        bucket_by="id",
    )
    return load_factors(model.vectors.sparkSession, path)


def load_factors(spark: SparkSession, path: str) -> FactorModel:
    """Load a saved factor model."""
    vectors, settings = load_model(spark, path)
    return FactorModel(vectors, settings["rank"], settings, is_bucketed=True)


def get_step_path(folder: str, step: int) -> str:
    """Return the model path for one step in a chain of training runs."""
    return f"{folder}/step_{step}"
