"""Persist fitted models in a store, so that later runs load the latest fully saved version."""

from uuid import uuid4

from pyspark.ml import PipelineModel

from freshet.sinks.store import Store


def save_model(store: Store, name: str, model: PipelineModel) -> None:
    """Save ``model`` to a new folder, and register it under ``name`` only after the save completes."""
    folder = f"models/{name}-{uuid4().hex}"
    model.save(store.folder.path(folder))
    store.update(lambda txn: txn.notes.update({f"model {name}": folder}))


def load_model(store: Store, name: str) -> PipelineModel:
    """Load the latest model saved under ``name``."""
    return PipelineModel.load(store.folder.path(store.latest().notes[f"model {name}"]))
