"""Builders for test input tables. All names, log lines and malformed records are synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.schemas import TABLES

MAX_ID, MIN_ID = 2**63 - 1, -(2**63)
BIG_ID = 2**53 + 1
NAN, INF = math.nan, math.inf
JULY_2024 = 1_719_792_000


def make_arrow_table(rows: list[tuple], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a table name in ``TABLES`` or a DDL string."""
    schema = TABLES[schema].columns if schema in TABLES else schema
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLES[name].columns), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def make_movie(
    mid, name=None, description=None, genres=None, issue=None, actors=None
) -> tuple:
    return (
        mid,
        name,
        description,
        "90 minutes",
        issue,
        "2001",
        "English",
        genres,
        actors,
        "C. Three",
    )


def make_profile(username, uid, pref_genres=None, created_ms=1000) -> tuple:
    return username, uid, not pref_genres, created_ms, pref_genres


def make_request(
    route, username=None, mid=None, score=None, num=None, text=None, at=None
) -> tuple:
    return at, route, username, mid, score, num, text


def assign_request_ids(requests: list[tuple], start: int = 1) -> list[tuple]:
    """Assign sequential IDs in arrival order and derive any missing timestamps from them."""
    return [
        (request_id, JULY_2024 * 1000 + request_id * 700 if at is None else at, *rest)
        for request_id, (at, *rest) in enumerate(requests, start)
    ]


def _build_edge_case_site() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    words = "red storm moon Ocean night élan 月亮 ветер r2d2 sky 𝒳x".split()
    genres = [
        "Action",
        "DRAMA",
        "Science fiction",
        "Musical",
        "Docudrama",
        " War ",
        "Dram",
        "",
    ]

    def random_text(n_words: int) -> str:
        return rng.choice([" ", ", ", "\u00a0", "—"]).join(
            rng.choices(words, k=n_words)
        )

    movies = [
        make_movie(
            MIN_ID,
            "red planet",
            "a red red storm",
            "Action|Science fiction",
            "March 4, 2011",
        ),
        make_movie(
            MAX_ID,
            "red planet",
            "a red red storm",
            "science FICTION|action|",
            " may 04, 2011 ",
        ),
        make_movie(BIG_ID, None, None, None, None),
        make_movie(-1, "", "", "", ""),
        make_movie(
            1,
            "e\u0301lan 🎬",
            random_text(3000),
            "Drama|Drama\tWar",
            "February 29, 2023",
        ),
        make_movie(
            2, "...", "!!!", "Supercalifragilisticexpialidocious", "February 29, 2024"
        ),
        make_movie(3, "Moon", random_text(5), "Tv", "Mar 4, 2030"),
        make_movie(4, "Moon", random_text(5), "Tv movie", "December 31, 9999"),
        *(
            make_movie(
                mid,
                random_text(2),
                random_text(12),
                "|".join(rng.sample(genres, 2)),
                "2014-07-09",
                random_text(4),
            )
            for mid in range(5, 30)
        ),
    ]
    mids = [row[0] for row in movies] + [998, 999]
    profiles = [
        make_profile("ann", 1, ["Science fiction"]),
        make_profile("Ann", 1, ["Drama", "Action"], created_ms=5),
        make_profile("zoë", 2, []),
        make_profile("zoe\u0308", -3, None),
        make_profile("max", MAX_ID, ["Music", "War", "Tv movie"]),
        make_profile("min", MIN_ID, ["Drama", "Drama", "Action"]),
        make_profile("big", BIG_ID, [None, "drama"]),
        make_profile(" ", 4, [" Drama"]),
        make_profile("never rated", -77, ["Action", "Science fiction", ""]),
        make_profile("holds the hash of abc", 96354, ["Western"]),
    ]
    usernames = [row[0] for row in profiles] + ["ANN", "nobody", None]
    uids = [1, 2, -3, 4, 5, 6, MAX_ID, BIG_ID]
    scores = [
        0.5,
        1.0,
        2.5,
        3.0,
        3.0,
        3.5,
        4.0,
        5.0,
        5.0,
        3.25,
        0.25,
        5.25,
        -1.0,
        10.0,
        NAN,
        INF,
    ]
    edge_case_timestamps = [
        0,
        -1,
        None,
        10**11 - 1,
        10**11,
        1_262_303_999,
        1_262_304_000_000,
        MAX_ID,
        MIN_ID,
    ]

    def random_timestamp():
        return (
            rng.choice(edge_case_timestamps)
            if rng.random() < 0.3
            else JULY_2024 - rng.randrange(10**7)
        )

    ratings = [
        (
            rng.choice(uids),
            rng.choice(mids),
            rng.choice([*scores, None, -INF]),
            random_timestamp(),
        )
        for _ in range(90)
    ]
    ratings += [(1, 1, 5.0, 1_600_000_000)] * 45 + [(2, 997, None, None)]
    tag_texts = [
        "Moon",
        "moon",
        "",
        " ",
        "red|storm",
        " sky sky ",
        None,
        "月亮",
        "🎬",
        "￮",
    ]
    tags = [
        (
            rng.choice(uids),
            rng.choice(mids[:10] + [999]),
            rng.choice(tag_texts),
            random_timestamp(),
        )
        for _ in range(60)
    ]
    tags += tags[:10] + [(1, 20, None, 5), (1, 21, "", 5)]
    events = [
        (
            seq,
            rng.choice([BIG_ID] * 5 + uids + [50]),
            rng.choice(mids[:14] + [999]),
            rng.choice(scores),
            (
                JULY_2024 + rng.randrange(-9, 9) * 10**6
                if seq % 25
                else rng.choice([-5, MAX_ID])
            ),
        )
        for seq in range(1, 161)
    ]
    similarities = [0.6, 0.7, 0.7000001, 0.8, 0.8, 0.95, 1.0]
    edges = [
        (mid, neighbour_mid, rng.choice(similarities))
        for mid in mids[:-2] + [999]
        for neighbour_mid in (
            [*mids, *range(100, 200)] if mid == 1 else rng.sample(mids, 28)
        )
        if neighbour_mid != mid and mid != 3
    ]

    def make_vector(index: int) -> list[float]:
        edge_case_vectors = [
            [0.0] * 16,
            [0.5] * 16,
            [0.5] * 16,
            [2.0] * 16,
            [-1.0] * 16,
        ]
        return (
            edge_case_vectors[index]
            if index < 5
            else [rng.gauss(0.5, 0.3) for _ in range(16)]
        )

    texts_by_route = {
        "newtag": tag_texts,
        "remove_tag": tag_texts,
        "pref": ["War", "Drama,,War,", ",", "", " Tv ,Tv", ",Action", None],
        "search": [
            "red storm",
            "STORM red red",
            "",
            "?!",
            None,
            "月亮 moon",
            "élan",
            "unheard",
        ],
        "genres": [
            "Acton",
            "darma",
            "Drama",
            "tv",
            "t",
            "",
            None,
            " war",
            "Tv movie",
            "drämá",
        ]
        + ["supercalifragilisticexpialidocius", "xupercalifragilisticexpialidociouss"],
    }
    routes = [
        *texts_by_route,
        "rate",
        "rate",
        "rate",
        "remove_rating",
        "guess",
        "guess",
        "wish",
        "same",
    ]
    routes += ["info", "tag", "mytag", "mytag", "myrate", "stat", "login"]
    requests = [
        make_request(
            route,
            rng.choice(usernames),
            rng.choice(mids[:8] + [999, None]),
            rng.choice(
                [7.0, 8.25, 6.125, 2.01, 0.0, -0.001, -8.25, 11.0, 2e7, NAN, INF, None]
            ),
            rng.choice([6, 6, 100, 1, 0, -1, None]),
            rng.choice(texts_by_route.get(route, [None])),
            rng.choice([None, None, JULY_2024 * 1000, -1500]),
        )
        for route in rng.choices(routes, k=500)
    ]
    for username in [
        "BB",
        "Aa",
        "Aa",
        "abc",
        "ann",
        "",
        None,
        "😀 new",
        "a rather long name",
        "nobody",
    ]:
        requests.insert(
            rng.randrange(len(requests)), make_request("register", username)
        )
        requests.insert(
            rng.randrange(len(requests)), make_request("pref", username, text="War")
        )
    requests += [
        make_request("register", "C#", at=-9000),
        make_request("pref", "C#", text="Drama", at=-9000),
        make_request("remove_movie", mid=4),
        make_request("remove_movie"),
        make_request("remove_user", "ann"),
        make_request("remove_user", "nobody"),
        make_request("same", mid=1, num=2**31 - 1),
        make_request("guess", "min", num=3),
        make_request("wish", "min", num=3),
    ]

    raw_integers = [
        "1",
        " 2\t",
        "+3",
        "-0",
        "007",
        "1.0",
        "1e2",
        "",
        "x",
        "٣",
        "1\u2028",
        "1\u00a0",
    ]
    raw_integers += [
        str(MAX_ID),
        str(MAX_ID + 1),
        str(MIN_ID),
        "100000000000",
        "99999999999",
    ]
    raw_decimals = [
        "4.5",
        " .5",
        "5.",
        "-1E+1",
        "NaN",
        "Infinity",
        "1e999",
        "4d",
        "0x1p2",
        "",
        ".",
    ]

    def random_record(third_field_values: list[str], separator: str) -> str:
        fields = [rng.choice(raw_integers[:5] * 8 + raw_integers) for _ in range(3)]
        fields.insert(2, rng.choice(third_field_values[:4] * 4 + third_field_values))
        return separator.join(
            rng.choice([fields] * 6 + [fields[:3], [*fields, "extra"]])
        )

    movie_lines = [
        "\ufeff9^After a byte order mark^^^^^^^^",
        "mid^name^descri^timelong^issue^shoot^language^genres^actors^directors",
        "1^Early^plot^90^^2001^English^Drama^A^B",
        ' 2 ^ "Quoted ^plot, with comma^^^^^Action|Drama^^',
        "1^Later^plot^90^^2001^English^Adventure^A^B^eleventh",
        "1^Cut short",
        "",
        "3^Third^^^^^^Action^^",
        "+7^Seventh^^^^^^^^",
        "8^Unrated^^^^^^Drama|Action^^",
        "1.5^Bad id^^^^^^^^",
    ]
    import_lines = [("movies", line) for line in movie_lines]
    import_lines += [
        ("ratings", random_record(raw_decimals, ",")) for _ in range(120)
    ] + [("ratings", "")]
    import_lines += [
        ("tags", random_record(["Moon", " moon ", "", '"x', "a,b"], ","))
        for _ in range(60)
    ]
    marker = "MOVIE_RATING_PREFIX:"
    log_lines = [
        f"12:00 INFO : {marker}{random_record(raw_decimals, '|')}" for _ in range(90)
    ]
    log_lines += ["", "no marker", marker, f"{marker.lower()}1|2|3|4"]
    log_lines += [f"{marker} 1|2|3|4 {marker}5|6|1|8"]
    rng.shuffle(log_lines)

    return {
        "movies": movies,
        "ratings": ratings,
        "movie_tags": tags,
        "user_profiles": profiles,
        "genre_labels": [
            (label,) for label in "Action Drama Science Music War Tv Western".split()
        ],
        "import_lines": [
            (line_number, *line) for line_number, line in enumerate(import_lines)
        ][::-1],
        "app_log": list(enumerate(log_lines, 1)),
        "rating_events": events,
        "service_requests": assign_request_ids(requests),
        "movie_vectors": [
            (mid, make_vector(index))
            for index, mid in enumerate(mids[::-1])
            if mid != 7
        ],
        "user_vectors": [
            (uid, make_vector(index)) for index, uid in enumerate([MIN_ID, *uids[:-1]])
        ],
        "movie_neighbours": edges,
    }


EDGE_CASE_SITE = _build_edge_case_site()
