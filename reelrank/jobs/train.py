"""Training job: fit a model on rating files and save it to a model directory."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs.inputs import RatingFiles, load_rating_files
from reelrank.operators.training.fitting import (
    PRODUCTION_SETTINGS,
    TrainingSettings,
    TrainingSet,
)
from reelrank.sources.files import require_absent
from reelrank.sources.model_folder import save_model


@dataclass(frozen=True)
class TrainingSummary:
    """Summary of the training data: the input files, and ``n_ratings`` per ``side`` and ``id``."""

    files: RatingFiles
    counts: DataFrame


def train(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    checkpoint_path: str | None = None,
    settings: TrainingSettings = PRODUCTION_SETTINGS,
    strict: bool = False,
    overwrite: bool = False,
) -> TrainingSummary:
    """Fit a model to the rating files at ``data_path`` and save it at ``model_path``.

    If a model already exists and ``overwrite`` is not set, the job fails before training and leaves it
    untouched. If ``checkpoint_path`` is given, an interrupted run resumes from its checkpoint. Ids are
    saved as 32-bit integers, as in the input files, so MLlib can load the model.
    """
    if not overwrite:
        require_absent(spark, model_path)
    files = load_rating_files(spark, data_path, strict=strict)
    with TrainingSet(files.ratings) as training_set:
        model = training_set.fit(settings, checkpoint_path)
    save_model(model, model_path, overwrite, id_type="int", settings=asdict(settings))
    return TrainingSummary(files, training_set.counts)
