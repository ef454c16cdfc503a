"""Save and load factor models as the ``user_factors`` and ``movie_factors`` tables."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from reelwise.operators.model import FactorModel, infer_rank
from reelwise.sources import store, tables

# Key in ``notes`` that holds the model path when a version has no factor tables of its own.
LOCATION = "model"


def resolve_model_path(spark: SparkSession, folder: str) -> str:
    """Return the folder containing the two factor tables that ``read`` loads."""
    version = store.find_latest_version(spark, folder)
    return version.notes.get(LOCATION, version.path) if version else folder


def read(spark: SparkSession, folder: str) -> FactorModel:
    """Load the model in a data folder, a training job's latest model, or the release job's live model."""
    folder = resolve_model_path(spark, folder)
    user_factors_df, movie_factors_df = (
        tables.read(spark, folder, name) for name in ("user_factors", "movie_factors")
    )
    return FactorModel(user_factors_df, movie_factors_df, infer_rank(movie_factors_df))


def add(version: store.Version, model: FactorModel) -> FactorModel:
    """Write a model to an uncommitted version in single precision, and return the stored model."""
    float_features = col("features").cast("array<float>")
    user_factors_df, movie_factors_df = (
        df.withColumn("features", float_features) for df in (model.users, model.movies)
    )
    version.notes["rank"] = model.rank
    return FactorModel(
        *version.write_all(
            user_factors=user_factors_df, movie_factors=movie_factors_df
        ),
        model.rank
    )


def of(version: store.Version) -> FactorModel:
    """Load the model from a training job's version, including its ``n_ratings`` columns."""
    return FactorModel(
        version.read("user_factors"),
        version.read("movie_factors"),
        version.notes["rank"],
    )
