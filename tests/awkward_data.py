"""A small edge-case dataset with skew, ties and invalid records. All data, including corrupt lines, is synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

HOT_USER, HOT_MOVIE = 100, 200
LARGE_IDS = [-(2**63), 2**63 - 1, 2**40 + 3]
USERS = [HOT_USER, -7, 0, *LARGE_IDS, *range(1, 55)]
MOVIES = [HOT_MOVIE, 1311, -3, 0, *LARGE_IDS, *range(1, 62)]

_TIME = pa.timestamp("us")
_VECTOR = pa.list_(pa.float64())
_FACTOR_COLUMNS = {"id": pa.int64(), "features": _VECTOR}
COLUMNS = {
    "ratings": {
        "user_id": pa.int64(),
        "movie_id": pa.int64(),
        "rating": pa.float64(),
        "rated_at": _TIME,
        "received_at": _TIME,
    },
    "rating_lines": {
        "line_no": pa.int64(),
        "file_name": pa.string(),
        "line": pa.string(),
    },
    "movie_lines": {"line_no": pa.int64(), "line": pa.string()},
    "user_factors": _FACTOR_COLUMNS,
    "movie_factors": _FACTOR_COLUMNS,
    "rec_requests": {
        "request_id": pa.int64(),
        "requested_at": _TIME,
        "recommend_type": pa.string(),
        "input_id": pa.string(),
    },
    "pair_requests": {
        "pair_id": pa.int64(),
        "user_id": pa.int64(),
        "movie_id": pa.int64(),
    },
    "erasure_requests": {"user_id": pa.int64(), "requested_at": _TIME},
}

_START_TIME = datetime(2024, 4, 1)
_BURST_TIME = datetime(2024, 12, 5, 23, 30)


def write_tables(folder: Path, **rows) -> str:
    """Write every table as Parquet. Tables not given in ``rows`` are written empty."""
    for table, columns in COLUMNS.items():
        records = [dict(zip(columns, row)) for row in rows.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{table}.parquet",
        )
    return str(folder)


def write_edge_case_tables(folder: Path) -> str:
    rng = np.random.default_rng(7)
    ratings = _generate_ratings(rng)
    tables = {
        "ratings": ratings,
        "rating_lines": _generate_rating_lines(rng, ratings),
        "movie_lines": _generate_movie_lines(rng),
        "user_factors": _factors(rng, USERS[:-10] + [900, 901]),
        "movie_factors": [(HOT_MOVIE, [2.0] * 5), *_factors(rng, MOVIES[1:-8] + [800])],
        "rec_requests": _generate_requests(rng),
        "pair_requests": _generate_pairs(rng),
        "erasure_requests": [
            (user, _START_TIME)
            for user in (HOT_USER, HOT_USER, 2**40 + 3, 2**32 + 5, 50, 900, None)
        ],
    }
    shuffled = {
        name: [rows[i] for i in rng.permutation(len(rows))]
        for name, rows in tables.items()
    }
    return write_tables(folder, **shuffled)


def _skewed_choice(rng, values):
    return values[int(len(values) * rng.random() ** 1.5)]


def _random_timestamp(rng):
    return _START_TIME + timedelta(
        days=int(rng.integers(275)), minutes=15 * int(rng.integers(6))
    )


def _generate_ratings(rng):
    def random_rating():
        return float(rng.integers(2, 11)) / 2

    events = [
        (
            _skewed_choice(rng, USERS),
            _skewed_choice(rng, MOVIES),
            random_rating(),
            _random_timestamp(rng),
        )
        for _ in range(1100)
    ]
    events += [
        (user, movie, random_rating(), _random_timestamp(rng))
        for user in USERS[1:14]
        for movie in MOVIES[1:14]
    ]
    events += [
        (HOT_USER, movie, random_rating(), _random_timestamp(rng))
        for movie in MOVIES[3:] + [800]
    ]
    events += [
        (user, HOT_MOVIE, random_rating(), _random_timestamp(rng))
        for user in USERS[::2]
    ]
    events += [
        (
            HOT_USER,
            HOT_MOVIE,
            random_rating(),
            _BURST_TIME + timedelta(minutes=30 * (i % 9)),
        )
        for i in range(600)
    ]
    # A user-movie chain that forms its own connected component, and session gaps of just over 30 minutes.
    events += [
        (500 + i, 600 + i + offset, 4.0, _START_TIME)
        for i in range(12)
        for offset in (0, 1)
    ]
    events += [
        (3, 5, 2.25, _START_TIME + i * timedelta(minutes=30, microseconds=1))
        for i in range(3)
    ]
    events += [(4, 6, 5.0, datetime(2024, month, 1)) for month in (7, 10, 12)]
    delays = [
        timedelta(seconds=s) for s in (3, 3, 3, 3, 86_400, 86_401, -60, 30 * 86_400)
    ]
    rows = [(*event, event[3] + _skewed_choice(rng, delays)) for event in events]
    rows += [
        (1, 2, invalid, _START_TIME, _START_TIME)
        for invalid in (None, float("nan"), float("inf"), 0.0, 5.5, -1.0)
    ]
    rows += [
        (None, 777, 3.0, _START_TIME, _START_TIME),
        (778, None, 3.0, _START_TIME, _START_TIME),
        (None, None, None, None, _START_TIME),
    ]
    rows += [(779, 1, 4.0, None, _BURST_TIME), (2, 1, 5.0, None, _BURST_TIME)]
    return rows + rows[:40]


def _generate_rating_lines(rng, ratings):
    def to_jittered_epoch(timestamp):
        return int((timestamp - datetime(1970, 1, 1)).total_seconds()) + int(
            rng.integers(-1, 2)
        )

    lines = [
        f"{user}\t{movie}\t{6 - rating:g}\t{to_jittered_epoch(rated_at)}"
        for user, movie, rating, rated_at, _ in ratings[:1800:2]
    ]
    lines += ["70\t71\t3\t9999999999", "70\t72\t3\t17119296000", "70\t73\t0\t5"]
    lines += ["+70\t0074\t3d\t5\t\t", "70\t75\t3\tnow"]
    lines += [
        "",
        "",
        "  ",
        "\t\t\t",
        "1\t2",
        "1\t2\t3",
        "1\t2\t3\t",
        "1\t2\t3\t4\t5",
        " 1\t2\t3\t4",
        "1\t2.0\t3\t4",
    ]
    lines += [
        "1\t2\tNaN\t4",
        "1\t2\t1e999\t4",
        "1\t2\t 40e-1 \t4",
        '"1\t2\t3\t4',
        "1\t2\t3\t" + "é🎬" * 10_000,
    ]
    lines.insert(0, "\N{BYTE ORDER MARK}1\t2\t3\t4")
    return [
        (3 * i - 50, f"part-{min(i // 150, 3)}.tsv", line)
        for i, line in enumerate(lines)
    ] + [(9000, "z.tsv", "x")]


def _generate_movie_lines(rng):
    def make_line(movie, title, release_date="07-Mar-1999"):
        genre_flags = "|".join("1" if flag else "0" for flag in rng.random(19) < 0.15)
        return f"{movie}|{title}|{release_date}||http://films.example/{movie}|{genre_flags}"

    lines = [
        "id|title|released",
        *(
            make_line(movie, f"Film {movie}")
            for movie in MOVIES
            if movie not in (7, 8, 9)
        ),
    ]
    lines += [
        make_line(raw_id, f' "Twelve"\t{raw_id} 🎬')
        for raw_id in ("12.0", "12.5", " 12", "+12", "0012", "m12")
    ]
    lines += [
        make_line(13, "Again", raw_date)
        for raw_date in ("31-Feb-1999", "7-Mar-1999", "07-MAR-1999", "29-Feb-2000", "")
    ]
    lines += [
        make_line(8, ""),
        make_line(14, "Stray|bar"),
        make_line("1.5e1", "Fifteen"),
        "9|",
        "9||||",
        "16|Short",
        "17",
        "",
    ]
    lines += [
        f"{movie}|{' FILM 200' if movie % 2 else 'Film 200'}"
        for movie in range(7000, 7030)
    ]
    return [(10 * i + 5, line) for i, line in enumerate(lines)]


def _factors(rng, ids):
    vectors = rng.normal(0.6, 0.6, (len(ids), 5))
    vectors[2::3] = vectors[2]
    vectors[[4, 10]] = 0
    vectors[7], vectors[9] = vectors[6] * 2, -vectors[6]
    return list(zip(ids, vectors.tolist()))


def _generate_requests(rng):
    payloads = [("--U", str(_skewed_choice(rng, USERS))) for _ in range(60)]
    payloads += [("--M", str(_skewed_choice(rng, MOVIES))) for _ in range(40)]
    payloads += [
        ("--U", raw_id)
        for raw_id in (
            "+7",
            "007",
            "0" * 300 + "7",
            " 7",
            "7.0",
            "",
            None,
            "9" * 300,
            "-0",
            "54",
        )
    ]
    payloads += [
        (recommend_type, "1")
        for recommend_type in ("--u", "--U ", "-U", "--X", "", None)
    ]
    rows = [(i, _random_timestamp(rng), *payload) for i, payload in enumerate(payloads)]
    timestamps = [_BURST_TIME - timedelta(days=7, seconds=s) for s in (0, 1)]
    timestamps += [_BURST_TIME + timedelta(minutes=10 * i) for i in range(-30, 30)]
    rows += [
        (1000 + i, timestamp, "--U", str(HOT_USER))
        for i, timestamp in enumerate(timestamps)
    ]
    return rows + rows[::5]


def _generate_pairs(rng):
    pairs = [
        (_skewed_choice(rng, USERS), _skewed_choice(rng, MOVIES)) for _ in range(150)
    ]
    pairs += [(HOT_USER, movie) for movie in MOVIES + list(range(5000, 5030))] + [
        (HOT_USER, HOT_MOVIE)
    ] * 60
    pairs += [(None, 1)] * 30 + [(1, None), (None, None), (4242, 1)]
    return [(i, *pair) for i, pair in enumerate(pairs)]
