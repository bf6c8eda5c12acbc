"""A registry that versions fare line models and tracks the current one."""

from typing import Any

from pyspark.sql import SparkSession

from meterline.models.fare_line import FareLineModel
from meterline.sources.files import Journal


class ModelRegistry:
    """Stores every trained fare line with its evaluation results and promotion status.

    Each update writes one journal entry listing all versions, so readers always see exactly one
    complete current model: the most recently promoted version.
    """

    def __init__(self, spark: SparkSession, registry_dir: str) -> None:
        self._journal = Journal(spark, registry_dir)

    def versions(self) -> list[dict[str, Any]]:
        """Return all version records, oldest first."""
        return (self._journal.latest() or {}).get("versions", [])

    def has(self, source: str) -> bool:
        """Return whether a version has been trained on the batch named ``source``."""
        return any(version["source"] == source for version in self.versions())

    def add(
        self, source: str, model: FareLineModel | None, promoted: bool, **metrics: Any
    ) -> None:
        """Register a version. ``model`` is None if no line could be fitted to the batch."""
        version = {
            "source": source,
            "model": model and model.to_dict(),
            "promoted": promoted,
        }
        self._journal.append({"versions": [*self.versions(), version | metrics]})

    def load(self, version_index: int) -> FareLineModel | None:
        """Load the model at the zero-based ``version_index``, or return None if it has none."""
        model_dict = self.versions()[version_index]["model"]
        return model_dict and FareLineModel.from_dict(model_dict)

    def current(self) -> FareLineModel:
        """Return the most recently promoted model, which is used for scoring."""
        promoted = [version for version in self.versions() if version["promoted"]]
        return FareLineModel.from_dict(promoted[-1]["model"])
