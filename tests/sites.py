"""Small synthetic ratings datasets covering the edge cases that the table schemas allow."""

from __future__ import annotations

import io
import math
import random
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starweigh.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER
from starweigh.sources.tables import SCHEMAS

DAY = 86_400
NEW_YEAR_2021 = 1_609_459_200
HOT_USER, HOT_MOVIE = 7, 2**40

_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_GENRES = [
    *(
        "Drama",
        "Drama|Spy",
        "Spy|Drama",
        "Docu-Drama",
        "Comedy|Drama|Drama",
        "Comedy||3D",
    ),
    *(
        "drama",
        " Comedy",
        "|Sports",
        "",
        None,
        "(no genre given)",
        "Space-Opera|Opera",
        "Opera",
    ),
    *("Épopée", "Épopée", "\U0001f47b|Ghost", "Ｇhost", "S.y|[*"),
]
_TITLES = [
    *(
        "Alpha (1995)",
        "Beta (1995)  ",
        "Gamma (2030)",
        'Tab\t"q" \\ (0001)',
        "Delta (1984)",
    ),
    *("No year", "(199)", "Late (1999) cut", "Wide (１999)", "Break (2001) ", None),
]
# Deliberately malformed lines, plus a few valid lines that only look malformed.
_ODD_RATING_LINES = [
    *(
        "",
        "   ",
        "\t",
        "user::movie::rating::time",
        "1::2::3",
        "1::2::3::4::",
        "1:::2::3::4",
    ),
    *(
        "1::NA::3::4",
        "1::2::3,5::4",
        "1::2::3.::4",
        "1::2::3::12345678901",
        "７1::2::3::4",
    ),
    *(
        "1" * 19 + "::2::3::4",
        '"1"::2::3::4',
        "1::2::3::4\u0085",
        "\t1::2::3::4",
        "-1::2::3::4",
    ),
    *(
        " 007 :: 0003 :: -1.50 :: -43201 ",
        "9" * 18 + "::3::10::9999999999",
        "5::3::0::-43200",
    ),
]
_ODD_MOVIE_LINES = [
    *(
        "",
        "id::title::genres",
        "3::A::B::C",
        "4::Short",
        "5",
        " 06 ::: pad ::",
        "x7::T::G",
    ),
    *(
        "8::Twice::Drama",
        "8::Twice::Drama",
        "8::Other::Spy",
        '9::"Q"\t\\::a|b',
        "::T::G",
    ),
]


def utc_datetime(seconds: float) -> datetime:
    """Convert Unix epoch seconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, using the schema of the named source table."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _TYPES[data_type]) for column, data_type in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_dataset(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every source table as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def zip_bytes(
    members: Mapping[str, bytes | str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory zip archive from the given members. The output is deterministic."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with hot user and movie keys, duplicates, nulls, ties and boundary timestamps."""
    rng = random.Random(1)
    users = [-3, 0, 2**62, *range(1, 90)]
    movies = [-5, HOT_MOVIE, *range(1, 110)]
    days = [NEW_YEAR_2021 + rng.randrange(-200, 200) * DAY for _ in range(45)] + [
        0,
        NEW_YEAR_2021,
    ]
    quality = {movie: rng.gauss(3.3, 0.7) for movie in movies}

    def generate_rating(max_id_offset: int = 0) -> tuple:
        user = (
            HOT_USER
            if rng.random() < 1 / 3
            else rng.choice(users) + rng.randint(0, max_id_offset)
        )
        movie = (
            HOT_MOVIE
            if rng.random() < 1 / 3
            else movies[int(rng.random() ** 2 * len(movies))]
        )
        stars = min(
            5.0, max(0.5, round(2 * rng.gauss(quality[movie] + user % 3 / 3, 0.8)) / 2)
        )
        ts = rng.choice(days) + rng.choice(
            [-43_201, -43_200, -1, 0, 43_199, 43_200, 5_000]
        )
        row = [user, movie + rng.randint(0, max_id_offset // 4), stars, ts]
        if rng.random() < 0.05:
            row[rng.randrange(4)] = None
        elif rng.random() < 0.03:
            row[2] = rng.choice([math.nan, math.inf, -math.inf, -1.0, 0.0, 3.25, 10.0])
        return tuple(row)

    ratings = [generate_rating() for _ in range(1500)] + [
        (HOT_USER, 3, 4.0, NEW_YEAR_2021)
    ] * 300
    ratings += [(HOT_USER, movie, 3.0, NEW_YEAR_2021) for movie in movies[:-4]]
    ratings += [
        (500 + n, 500 + n + step, 2.0, NEW_YEAR_2021)
        for n in range(12)
        for step in (0, 1)
    ]
    rng.shuffle(ratings)

    events = [generate_rating(max_id_offset=12) for _ in range(300)] + ratings[:40]
    delays = [-5, 0, DAY, DAY + 0.000001, 400 * DAY]
    feed = [
        (event_id, *row, utc_datetime((row[3] or 0) + rng.choice(delays)))
        for event_id, row in enumerate(events, start=-9)
    ]
    lead_times = [-1, 0, 1, 7 * DAY, 7 * DAY + 1]
    requests = [
        (n, user, movie, None if ts is None else ts - rng.choice(lead_times))
        for n, (user, movie, _, ts) in enumerate(events[::2])
    ]
    update_times = [
        None,
        *(
            utc_datetime(day + offset)
            for day in days[:9]
            for offset in (0, 0.5, -0.5, 43_200)
        ),
    ]
    updates = [
        (n, rng.choice([None, 999, HOT_MOVIE, HOT_MOVIE, *movies[:9]]))
        + (rng.choice(_TITLES), rng.choice(_GENRES), rng.choice(update_times))
        for n in range(90)
    ]
    catalog = [
        (m, rng.choice(_TITLES), _GENRES[n % len(_GENRES)])
        for n, m in enumerate(movies)
    ]
    catalog = [*catalog[:20], *catalog[25:], (777, "Never rated (2001)", "Western")]

    rating_lines = ["::".join(map(str, row)) for row in ratings] + _ODD_RATING_LINES * 2
    movie_lines = ["::".join(map(str, row)) for row in catalog] + _ODD_MOVIE_LINES
    probe = [generate_rating(max_id_offset=12) for _ in range(400)] + [
        (1, 777, 4.0, 9 * DAY)
    ]
    return {
        "ratings": [(n - 20, *row) for n, row in enumerate(ratings)],
        "movies": catalog,
        "probe_ratings": [(n, *row) for n, row in enumerate(probe)],
        "rating_feed": feed + feed[::7] + feed[:1] * 100,
        "score_requests": requests + requests[::5],
        "movie_updates": updates + updates[::4],
        "rating_lines": [
            (n, f"part-{n % 3}.dat", line) for n, line in enumerate(rating_lines)
        ],
        "movie_lines": list(enumerate(movie_lines)),
        "rating_archives": _edge_case_archives(rating_lines, movie_lines),
    }


def _edge_case_archives(rating_lines: list[str], movie_lines: list[str]) -> list[tuple]:
    ignored_member = {"export/old/ratings.dat": "1::1::1::1"}
    first = zip_bytes(
        {RATINGS_MEMBER: "\n".join(rating_lines[:900]) + "\n", **ignored_member}
    )
    second = zip_bytes(
        {
            RATINGS_MEMBER: "\r\n".join(rating_lines[900:]),
            MOVIES_MEMBER: "\r".join(movie_lines).encode()
            + b"\n11::Caf\xe9 (1999)::Drama\n\n",
        }
    )
    # Deliberately corrupt archives: checksum mismatch, truncated, not a zip, empty and null.
    uncompressed = zip_bytes(
        {RATINGS_MEMBER: "1::2::3::4", "notes": "abc"}, zipfile.ZIP_STORED
    )
    corrupt = [
        uncompressed.replace(b"abc", b"abd"),
        first[:-30],
        b"not a zip",
        b"",
        None,
    ]
    without_lines = [zip_bytes({}), zip_bytes({RATINGS_MEMBER: ""})]
    contents = [first, *corrupt, second, first, *without_lines, second]
    return [(n - 2, "same name.zip", content) for n, content in enumerate(contents)]
