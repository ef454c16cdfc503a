"""Schema definitions for the library's tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructType,
)


def _schema(**columns: DataType) -> StructType:
    schema = StructType()
    for name, data_type in columns.items():
        schema.add(name, data_type)
    return schema


RATINGS = _schema(
    user_id=LongType(), movie_id=LongType(), rating=DoubleType(), rated_at=LongType()
)
MOVIES = _schema(movie_id=LongType(), title=StringType(), genres=StringType())
PROFILES = _schema(user_id=LongType(), movie_id=LongType(), rating=DoubleType())
LINES = _schema(file_path=StringType(), line_no=LongType(), line_text=StringType())
USER_FACTORS = _schema(user_id=LongType(), features=ArrayType(FloatType()))
MOVIE_FACTORS = _schema(movie_id=LongType(), features=ArrayType(FloatType()))

SCHEMAS_BY_TABLE = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "new_user_ratings": PROFILES,
    "rating_lines": LINES,
    "movie_lines": LINES,
    "landing_lines": LINES,
    "user_factors": USER_FACTORS,
    "movie_factors": MOVIE_FACTORS,
}
