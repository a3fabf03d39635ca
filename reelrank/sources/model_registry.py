"""A registry of versioned models with one active version."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from reelrank.errors import ModelLoadError
from reelrank.model import FactorModel
from reelrank.sources.files import list_names, read_text_file, staged, write_note
from reelrank.sources.model_folder import (
    load_model,
    open_model,
    read_metadata,
    save_model,
)


class ModelRegistry:
    """A directory that stores models in ``versions/<n>`` and their promotion history in ``promotions/<n>``.

    The latest promotion identifies the active model. All entries are immutable and committed
    atomically, so readers see a complete model even if the single writer fails midway.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[int]:
        """Return all saved version numbers in ascending order, starting at 1."""
        return self._numbers("versions")

    def add(
        self, model: FactorModel, settings: Mapping[str, object] | None = None
    ) -> int:
        """Save a model as the next version without promoting it."""
        version = max(self.versions(), default=0) + 1
        save_model(model, self._entry("versions", version), settings=settings)
        return version

    def promote(self, version: int) -> None:
        """Make a saved version active. Promote an older version to roll back."""
        self.metadata(version)
        promotion_id = max(self._numbers("promotions"), default=0) + 1
        with staged(
            self.spark, self._entry("promotions", promotion_id)
        ) as staging_path:
            write_note(self.spark, staging_path, str(version))

    def is_serving(self) -> bool:
        """Return whether any version has been promoted."""
        return bool(self._numbers("promotions"))

    def version_in_service(self) -> int:
        """Return the most recently promoted version."""
        promotions = self._numbers("promotions")
        if not promotions:
            raise ModelLoadError(f"no model has been promoted in {self.path}")
        return int(
            read_text_file(self.spark, self._entry("promotions", promotions[-1]))
        )

    def load(self, version: int | None = None) -> FactorModel:
        """Load and validate a version, by default the active one."""
        return load_model(
            self.spark, self._entry("versions", version or self.version_in_service())
        )

    def open(self, version: int) -> FactorModel:
        """Open a version without reading any vectors, relying on the validation done when it was saved."""
        return open_model(self.spark, self._entry("versions", version))

    def product_path(self, version: int, name: str) -> str:
        """Return the path of a table derived from a model version."""
        return f"{self._entry('products', version)}/{name}"

    def metadata(self, version: int) -> dict:
        """Return a version's metadata, including its rank and saved settings."""
        return read_metadata(self.spark, self._entry("versions", version))

    def _numbers(self, subdir: str) -> list[int]:
        return sorted(
            int(name) for name in list_names(self.spark, f"{self.path}/{subdir}")
        )

    def _entry(self, subdir: str, entry_id: int) -> str:
        return f"{self.path}/{subdir}/{entry_id:06d}"
