"""Shared DuckDB SQL expressions and CTEs used by the plans' queries."""


def try_cast_integer(expr: str) -> str:
    """Return SQL that casts a string to BIGINT, or to null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, ' *-?[0-9]{{1,18}} *') THEN CAST(trim({expr}) AS BIGINT) END"


def try_cast_decimal(expr: str) -> str:
    """Return SQL that casts a decimal string to DOUBLE, or to null if it is invalid."""
    pattern = " *-?[0-9]{1,18}([.][0-9]{1,18})? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN CAST(trim({expr}) AS DOUBLE) END"


def boolean(expr: str) -> str:
    """Return SQL that casts a string to BOOLEAN, or to null if it is invalid."""
    return f"CASE lower({expr}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def parse_quoted_fields(line: str) -> str:
    """Return SQL that parses a CSV line into a list of unquoted fields, or null if it is malformed."""
    field_pattern = '("(?:[^"]|"")*"|[^",][^,]*|),'
    unquoted = (
        """CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END"""
    )
    return f"""CASE WHEN regexp_full_match({line} || ',', '(?:{field_pattern})+')
        THEN [nullif({unquoted}, '') FOR f IN regexp_extract_all({line} || ',', '{field_pattern}', 1)] END"""


def dot_product(left: str, right: str) -> str:
    """Return SQL for the dot product of two vectors in double precision."""
    return f"list_dot_product(CAST({left} AS DOUBLE[]), CAST({right} AS DOUBLE[]))"


def half_star(expr: str) -> str:
    """Return SQL that rounds to the nearest half star, with ties rounded to the whole star."""
    return f"(round_even(({expr}) * 2, 0) / 2 + 0.0)"


# Deterministic hash of (user_id, movie_id), scaled to [0, 1), for the train/holdout split.
HASH_FRACTION = "(CAST('0x' || substr(md5('42:' || user_id || ':' || movie_id), 1, 8) AS BIGINT) / 4294967296)"

IS_COMPLETE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"

ERROR_METRICS = "avg((rating - half_star) ** 2) AS mse, sqrt(avg((rating - half_star) ** 2)) AS rmse"

RATING_FIELDS_CTE = f"""rating_fields AS (
    SELECT file_path, line_no, line_text, {try_cast_integer("f[1]")} AS user_id, {try_cast_integer("f[2]")} AS movie_id,
           {try_cast_decimal("f[3]")} AS rating, {try_cast_integer("f[4]")} AS rated_at
    FROM (SELECT *, string_split(line_text, ',') AS f FROM rating_lines WHERE line_no <> 1))"""

VALID_RATINGS_CTE = f"""{RATING_FIELDS_CTE},
valid_ratings AS (SELECT * EXCLUDE (line_text) FROM rating_fields WHERE {IS_COMPLETE})"""

VALID_MOVIES_CTE = f"""valid_movies AS (
    SELECT file_path, line_no, {try_cast_integer("p[1]")} AS movie_id, p[2] AS title, p[3] AS genres
    FROM (SELECT *, {parse_quoted_fields("line_text")} AS p FROM movie_lines WHERE line_no <> 1)
    WHERE len(p) = 3 AND movie_id IS NOT NULL)"""

LANDED_CTE = f"""headers AS (
    SELECT file_path, line_text AS header, [lower(trim(n, ' ')) FOR n IN string_split(line_text, ',')] AS names
    FROM landing_lines WHERE line_no = 1),
data_lines AS (
    SELECT file_path, line_no, names, {parse_quoted_fields("line_text")} AS fields
    FROM landing_lines JOIN headers USING (file_path)
    WHERE line_no > 1 AND line_text <> '' AND line_text <> header AND len(fields) = len(names))"""

SPLIT_CTE = f"""split AS (
    SELECT user_id, movie_id, rating, {HASH_FRACTION} >= 0.8 AS held_out FROM ratings WHERE {IS_COMPLETE})"""

PROFILE_SPLIT_CTE = f"""profile_split AS (
    SELECT user_id, movie_id, rating, {HASH_FRACTION} >= 0.5 AS held_out FROM new_user_ratings WHERE {IS_COMPLETE})"""

TITLES_CTE = "titles AS (SELECT movie_id, min(title) AS title FROM movies WHERE movie_id IS NOT NULL GROUP BY ALL)"

SUPPORT_CTE = "support AS (SELECT movie_id, count(*) AS n_ratings FROM ratings WHERE movie_id IS NOT NULL GROUP BY ALL)"

ELIGIBLE_CTE = f"""{SUPPORT_CTE},
eligible AS (
    SELECT movie_id, n_ratings, features FROM support JOIN movie_factors USING (movie_id)
    WHERE n_ratings >= 25 AND movie_id IN (SELECT movie_id FROM movies))"""

GENRES_CTE = """genres AS (
    SELECT DISTINCT movie_id, trim(piece, ' ') AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies) WHERE genre <> '')"""


def scored(ratings_sql: str) -> str:
    """Build the ``scored`` CTE: ratings whose user and movie have factors, with ``prediction`` and ``half_star``."""
    return f"""scored AS (
    SELECT user_id, movie_id, rating, {dot_product("u.features", "m.features")} AS prediction,
           {half_star("prediction")} AS half_star
    FROM ({ratings_sql}) JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id))"""


SCORED_HOLDOUT_CTE = f"{SPLIT_CTE}, {scored('FROM split WHERE held_out')}"


def lists(
    users_sql: str, candidates_sql: str, seen_sql: str, cte_name: str = "lists"
) -> str:
    """Build a CTE of the top 25 recommendations per user, excluding the user-movie pairs in ``seen_sql``."""
    return f"""{cte_name} AS (
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id) AS INT) AS place,
           movie_id, prediction
    FROM (SELECT user_id, movie_id, {dot_product("u.features", "m.features")} AS prediction
          FROM ({users_sql}) u, ({candidates_sql}) m) ANTI JOIN ({seen_sql}) USING (user_id, movie_id)
    QUALIFY place <= 25)"""
