"""Default settings. Every function that uses one also accepts it as an argument."""

# Recommendation list length, and the minimum number of ratings a movie needs to be recommended.
TOP_K = 25
MIN_RATINGS = 25

# Minimum rating that counts as a like, and the number of users who must like two movies for them to be neighbours.
LIKE_THRESHOLD = 4.0
MIN_COMMON_FANS = 5

# The default new user, and their profile as (movie_id, rating) pairs.
NEW_USER_ID = 0
NEW_USER_PROFILE = (
    (1, 3.0),
    (16, 3.0),
    (25, 4.0),
    (32, 4.0),
    (50, 4.0),
    (260, 4.0),
    (296, 3.0),
    (335, 1.0),
    (379, 1.0),
    (858, 5.0),
)

# The hold-out split, as (training, test) weights.
SPLIT_SEED = 42
RATING_SPLIT_WEIGHTS = (8, 2)
PROFILE_SPLIT_WEIGHTS = (5, 5)

# Alternating least squares (ALS) hyperparameters.
RANK = 20
ITERATIONS = 10
REG_PARAM = 0.1
MODEL_SEED = 5

# Filter values for the baseline and the saved queries.
GENRE = "Mystery"
GENRE_PAIR = ("Fantasy", "Adventure")
YEAR = 2018
YEARS = (2016, 2018)
TOP_RATING = 5.0
LOW_RATINGS = (1.0, 2.0)
LOW_RATED_YEAR = 1995

# Database and table names in the SQL catalog.
DATABASE = "users"
MOVIES_TABLE = "movies_table"
RATINGS_TABLE = "ratings_table"
