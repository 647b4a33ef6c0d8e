"""Persist trained models for reuse across scoring runs."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from studymirror.sources.scratch import scratch_folder, temporary_folder
from studymirror.sources.versioned import NO_COMMIT, VersionedFolder

MODEL = "model"


def load_or_train(
    spark: SparkSession, path: str | None, train: Callable[[], PipelineModel | None]
) -> PipelineModel | None:
    """Load the model at ``path``, or call ``train`` and save its model there if none exists.

    Without a path the model is saved in scratch space. A partially written model is never loaded.
    """
    model_store = VersionedFolder(spark, path or scratch_folder(spark, MODEL))
    if model_store.latest() is not NO_COMMIT:
        return PipelineModel.load(model_store.latest().folders[MODEL])
    if model := train():
        folders = model_store.new_folders(MODEL)
        model.save(folders[MODEL])
        model_store.commit(folders)
    return model


def strip_training_summary(spark: SparkSession, model: PipelineModel) -> PipelineModel:
    """Drop the model's training summary by saving and reloading the model.

    The summary references the SparkSession, which would be serialised with every scoring task.
    That fails once the session has been used to observe a DataFrame.
    """
    with temporary_folder(spark) as folder:
        model.save(folder)
        return PipelineModel.load(folder)
