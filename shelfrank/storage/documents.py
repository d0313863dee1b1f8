"""Persist small fitted models as JSON files on shared storage."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from shelfrank.storage.files import StoragePath


def save_document(spark: SparkSession, directory: str, content: dict) -> None:
    """Save a model as a new versioned JSON file in ``directory``, retaining earlier versions."""
    model_dir = StoragePath(spark, directory)
    versions = [
        int(name[len("model-") : -len(".json")])
        for name in model_dir.matching("model-*.json")
    ]
    model_dir.child(f"model-{max(versions, default=0) + 1:06d}.json").create_text(
        json.dumps(content, indent=2)
    )


def load_document(spark: SparkSession, directory: str) -> dict | None:
    """Load the latest model version from ``directory``, or return None if there is none."""
    model_dir = StoragePath(spark, directory)
    latest_file = max(model_dir.matching("model-*.json"), default=None)
    return json.loads(model_dir.child(latest_file).read_text()) if latest_file else None
