"""A small synthetic dataset covering every data quality issue the tables may have.

Ratings are skewed: a third are for one movie and a third are from one user. IDs span the 64-bit range. The raw
lines include deliberately corrupted text.
"""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelwise import defaults
from reelwise.sources import schemas, tables
from tests.support import make_line_rows

MOVIE_IDS = [
    *dict(defaults.NEW_USER_PROFILE),
    0,
    -3,
    2**63 - 1,
    -(2**63),
    *range(2**40, 2**40 + 46),
]
USER_IDS = [*range(-2, 60), 2**63 - 1, -(2**63), 2**32 + 1, 2**53 + 1]
NEW_USER_IDS = [0, 7, *range(10**15, 10**15 + 8)]

TITLES = [
    "Long Night, The (1995)",
    'Say "Hi", Bo (2018)',
    "2018 Nights (1999)",
    "Gap (2017)",
    "Span (2016-2018)",
    "Twice (2016) (2018)",
    "100%_real (1995) ",
    "long night, the (1995)",
    "Caf\u00e9 (2016)",
    "Cafe\u0301 (2016)",
    "\uff5e wave (1995)",
    "\U0001f3ac reel (1995)",
    "Digits (\u0661\u0669\u0669\u0665)",
    "Back\\slash (0042)",
    "Line\u2028separator (2018)",
    "No year",
    "Very " * 3000 + "long (1995)",
    "",
    None,
]
GENRES = [
    "Mystery",
    "Drama|Mystery",
    "Mystery-Thriller",
    "mystery",
    " Drama | Mystery ",
    "Adventure|Fantasy",
    "Fantasy|Mystery|Adventure",
    "Fantasy",
    "Drama|Drama||",
    "Film Noir|\u00a0War",
    "",
    None,
]
STARS = [
    0.5,
    1.0,
    1.0,
    1.5,
    2.0,
    2.0,
    2.5,
    3.0,
    3.5,
    4.0,
    4.0,
    4.5,
    5.0,
    5.0,
    5.0,
    0.0,
    -0.0,
    -1.0,
    3.25,
    10.0,
    None,
]
TIMESTAMPS = [
    None,
    -(2**31),
    -1,
    0,
    86_399,
    86_400,
    1_500_000_000,
    1_500_040_000,
    2**31 - 1,
]

RATING_HEADER = "user_id,movie_id,rating,timestamp"
EDGE_CASE_RATING_LINES = [
    "",
    "   ",
    ",,,",
    "1,16",
    "1,16,5",
    " 2 , 16 , 5.0 , 9 ",
    "3,16,1,yesterday",
    "4,16,2,9,resent",
    "5,16,NaN,9",
    "6,16,1e3,9",
    "+7,16,4,9",
    "8,16,4.,9",
    "9,16,.5,9",
    "10,1.5,4,9",
    '"11",16,4,9',
    "\t12,16,4,9",
    "13,16,4\u2028",
    "14,16,4,9\u0085",
    "\u0661,16,4,9",
    "-0,0016,-0.0,-9",
    "999999999999999999,16,4,1000000000000000000",
    "1000000000000000000,16,4,9",
    "#15,16,4,9",
    "," * 30_000,
    RATING_HEADER,
    RATING_HEADER.upper(),
]
EDGE_CASE_MOVIE_LINES = [
    "",
    "77,Short",
    '78,"Unclosed, quote,Mystery',
    '79,"Closed" early,Mystery',
    '80, "Late, quote",Mystery',
    '81,Inner "quote",Mystery',
    '"82","","Mystery"',
    '" 83 ","""",',
    "84,Unquoted, comma,Mystery",
    "x,Bad id,Mystery",
    ",No id,Mystery",
    '85,"' + '""a,' * 20_000 + '",Mystery',
    "86,\\N,null",
    "movie_id,title,genres",
]
LANDING_FILES = {
    "ratings/day=2020-01-01/a.csv": [
        RATING_HEADER,
        "1,2,3,4",
        "1,2,3,4",
        "",
        "1,2",
        RATING_HEADER,
        '"5", 6 ,NaN,',
    ],
    "ratings/day=2020-01-01/only-header.csv": ["user_id,Unused"],
    "ratings/day=2020-01-03/b.csv": [
        " Movie_ID,user_id,device, rating,RATING,verified",
        "2,1,tv,3.5,x,TRUE",
        '2,1,"",x,1, true',
    ],
    "ratings/day=2020-02-29/c.csv": [
        "review,user_id,,file_path,a.b`c,rated_at,_batch",
        '"Fine, ""truly""",1,e,f,g,h,i',
        '"Broken,1,,,,,',
    ],
    "ratings/day=2020-03-01/no-header.csv": [None, "1,2,3,4"],
    "ratings/day=2021-02-29/impossible.csv": ["user_id,leap", "1,true"],
    "ratings/day=0000-01-01/year-zero.csv": ["user_id", "1"],
    "ratings/day=2020-1-5/short-date.csv": ["user_id", "2"],
    "ratings/day=2020-01-01/nested/d.csv": ["user_id", "3"],
    "ratings/undated.csv": ["user_id", "4"],
    "ratings-old/day=2020-01-01/e.csv": ["user_id", "x"],
    "movies/day=2020-01-02/f.csv": [
        "id,budget,seen,mixed,notes,\u00c9t\u00e9",
        "1,10,true,1,,a",
        "2,10.5,False,true,,b",
    ],
    "movies/day=2020-01-04/blank-header.csv": ["", "text", " ", "a,b"],
    "headless/day=2020-01-02/g.csv": [None, "1"],
    "loose.csv": ["n", "1234567890123456789"],
}


def write_tables(folder: str, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all tables to ``folder`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in schemas.SCHEMAS_BY_TABLE.items():
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            tables.path(folder, name),
        )
    return folder


def build_tables() -> dict[str, list[tuple]]:
    """Generate the edge-case rows, keyed by table name."""
    rng = random.Random(7)

    def sample_skewed(ids: list) -> int | None:
        return ids[1] if rng.random() < 1 / 3 else rng.choice(ids)

    def make_factors(ids: list[int]) -> list[tuple]:
        # Multiples of 0.25 keep floating-point products exact, so ties are the same in every engine.
        shared_vectors = [[0.0] * 20, [0.5] * 20]
        random_vectors = (
            [rng.choice([0.0, 0.25, 0.5, 0.75, -0.25]) for _ in range(20)] for _ in ids
        )
        return [
            (key, rng.choice([vector] * 5 + shared_vectors))
            for key, vector in zip(ids, random_vectors)
        ]

    def quote_csv(text: str | None) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if text and ("," in text or '"' in text)
            else text or ""
        )

    user_ids = [*USER_IDS, None]
    movie_ids = [*MOVIE_IDS, None, 404]
    ratings = [
        (
            sample_skewed(user_ids),
            sample_skewed(movie_ids),
            rng.choice(STARS),
            rng.choice(TIMESTAMPS),
        )
        for _ in range(3000)
    ]
    boundary_counts = {24: 24, 125: 125, 26: 25}
    ratings += [
        (1000 + n, movie_id, 4.0, 0)
        for movie_id, count in boundary_counts.items()
        for n in range(count)
    ]
    ratings += [(5000 + n, 5000 + n // 2, 3.0, 0) for n in range(60)] + [
        (1, 6000 + n, 3.0, 0) for n in range(20)
    ]
    ratings += [(1, 27, None, 0)] * 30 + ratings[:50] + [(None, None, None, None)]

    catalog_ids = [*MOVIE_IDS[:-3], *MOVIE_IDS[:12], 24, 26, 27, 125, 999, None, None]
    movies = [
        (movie_id, TITLES[n % len(TITLES)], rng.choice(GENRES))
        for n, movie_id in enumerate(catalog_ids)
    ]
    movies += movies[:6]

    profiles = [
        (user_id, rng.choice(movie_ids), rng.choice(STARS))
        for user_id in NEW_USER_IDS
        for _ in range(12)
    ]
    profiles += [
        (NEW_USER_IDS[2], movie_id, 3.0) for movie_id in MOVIE_IDS[:50]
    ] + profiles[:5]
    profiles += [(-50, 404, 4.0), (-51, None, None), (-52, 1, None)]

    rating_lines = [
        ",".join("" if value is None else str(value) for value in row)
        for row in ratings[::2]
    ]
    rating_lines += [
        f"{user_id},{MOVIE_IDS[1]},4.5,{2**31 - 1}" for user_id in range(80)
    ]
    movie_lines = [
        f"{movie_id},{quote_csv(title)},{quote_csv(genres)}"
        for movie_id, title, genres in movies[5:]
    ]
    model_user_ids = {
        *USER_IDS[1:50],
        *USER_IDS[-4:],
        *NEW_USER_IDS[:7],
        *range(1000, 1100),
        -51,
        31337,
    }
    return {
        "ratings": ratings,
        "movies": movies,
        "new_user_ratings": profiles,
        "user_factors": make_factors(sorted(model_user_ids)),
        "movie_factors": make_factors(
            [*MOVIE_IDS[:8], *MOVIE_IDS[10:], 24, 26, 27, 125, 5000, 31337]
        ),
        "rating_lines": make_line_rows(
            {
                "ratings/a.csv": [
                    RATING_HEADER,
                    *rating_lines,
                    *EDGE_CASE_RATING_LINES,
                ],
                "ratings/data first.csv": ["1,16,5.0,1", "1,16,5.0,1", RATING_HEADER],
                "ratings/no=line%1.csv": [None, "2,16,5.0,2", None, "3,16,5.0,3"],
                "ratings/blank-first.csv": ["", "4,16,5.0,4", ""],
                "ratings/_hidden/.\u00fc" + "x" * 300: [RATING_HEADER, "5,16,5.0,5"],
                "only-header.csv": [RATING_HEADER],
            }
        ),
        "movie_lines": make_line_rows(
            {
                "movies/a.csv": [
                    "movie_id,title,genres",
                    *movie_lines,
                    *EDGE_CASE_MOVIE_LINES,
                ],
                "movies/b.csv": [
                    "1,Header,Mystery",
                    "1,Header,Mystery",
                    "16,Revised (1995),Mystery",
                    "25,,",
                ],
            }
        ),
        "landing_lines": make_line_rows(LANDING_FILES),
    }


def build_low_rank_tables() -> dict[str, list[tuple]]:
    """Return ``build_tables()`` with nearly all ratings replaced by values that a low-rank model can fit."""

    def to_low_rank(
        user_id: int | None, movie_id: int | None, rating: float | None, *rest
    ) -> tuple:
        if None not in (user_id, movie_id, rating) and rating != 3.25:
            rating = (
                3 + (movie_id % 3 - 1) / 2 + (user_id % 3 - 1) * (movie_id % 7 - 3) / 2
            )
        return user_id, movie_id, rating, *rest

    dataset = build_tables()
    return dataset | {
        name: [to_low_rank(*row) for row in dataset[name]]
        for name in ("ratings", "new_user_ratings")
    }
