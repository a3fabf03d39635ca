"""Tests for parsing rating and catalogue lines, validating requests and formatting scores. Bad lines are synthetic."""

from datetime import date

import pytest

from reelrank.errors import BadInputError
from reelrank.functions.numbers import format_score
from reelrank.model import FactorModel
from reelrank.operators.parsing.catalogue import (
    joined_titles,
    last_titles,
    extract_movie_genres,
    parse_catalogue,
)
from reelrank.operators.parsing.rating_lines import parse_first_three, parse_four_fields
from reelrank.operators.scoring.prediction import predict
from tests.support import make_lines_df, collect_sorted_rows, make_factors_df

VALID_RATING = (1, 2, 3.0)
INVALID_RATING_VALUES = ("3dd", "NaN", "Infinity", "1e999", "3,5", "0x1p2", ".")

# Each case is (input line, expected four-field parser result, expected lenient parser result).
RATING_LINE_CASES = [
    ("1\t2\t3\t4", VALID_RATING, VALID_RATING),
    ("1\t2\t3\t4\t\t", VALID_RATING, VALID_RATING),
    ("1\t2\t3\t ", VALID_RATING, VALID_RATING),
    ("1\t2\t3", "field_count", VALID_RATING),
    ("1\t2\t3\t", "field_count", VALID_RATING),
    ("1\t2\t3\t\t4", "field_count", VALID_RATING),
    ("1\t2\t3\t4\t5\t6\t7", "field_count", VALID_RATING),
    ("1\t2\t", "field_count", "bad_rating"),
    ("1,2,3,4", "field_count", "field_count"),
    ("", "field_count", "field_count"),
    (" 1\t2\t3\t4", "bad_user", VALID_RATING),
    ("1\t2 \t3\t4", "bad_movie", VALID_RATING),
    ("\t2\t3\t4", "bad_user", "bad_user"),
    ("1.0\tx\tx\t4", "bad_user", "bad_user"),
    ('"1"\t2\t3\t4', "bad_user", "bad_user"),
    ("\N{ARABIC-INDIC DIGIT ONE}\t2\t3\t4", "bad_user", "bad_user"),
    ("1\N{LINE SEPARATOR}\t2\t3\t4", "bad_user", "bad_user"),
    ("2147483648\t2\t3\t4", "bad_user", "bad_user"),
    (
        "-2147483648\t2147483647\t-6\t4",
        (-(2**31), 2**31 - 1, -6.0),
        (-(2**31), 2**31 - 1, -6.0),
    ),
    ("+1\t" + "0" * 300 + "2\t 30e-1 \t4", VALID_RATING, VALID_RATING),
    ("1\t2\t3.\t4", VALID_RATING, VALID_RATING),
    ("1\t2\t.5\t4", (1, 2, 0.5), (1, 2, 0.5)),
    ("1\t2\t3d\t4", VALID_RATING, "bad_rating"),
    ("1\t2\t3.1F\t4", (1, 2, 3.1), "bad_rating"),
    *(
        (f"1\t2\t{value}\t4", "bad_rating", "bad_rating")
        for value in INVALID_RATING_VALUES
    ),
]


@pytest.mark.parametrize(
    ("parser", "column"), [(parse_four_fields, 1), (parse_first_three, 2)]
)
def test_parses_rating_lines(spark, parser, column):
    parsed_df = parser(make_lines_df(spark, [case[0] for case in RATING_LINE_CASES]))

    actual = {
        row.line: (row.status, row.user_id, row.movie_id, row.rating)
        for row in parsed_df.collect()
    }
    assert actual == {
        case[0]: (
            (case[column], None, None, None)
            if isinstance(case[column], str)
            else ("ok", *case[column])
        )
        for case in RATING_LINE_CASES
    }


@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (parse_four_fields, "1\t2\t3\t4", "1\t2\t3"),
        (parse_first_three, "1\t2\t3", "1\t2"),
        (parse_catalogue, "1|A", "1|"),
        (joined_titles, "1|A", "1"),
        (last_titles, "1.0|", "1"),
    ],
)
def test_strict_mode_raises_on_malformed_line_with_line_number(spark, parse, good, bad):
    assert parse(make_lines_df(spark, [good]), strict=True).count() == 1
    with pytest.raises(BadInputError, match="field_count.*'line_no': 2"):
        parse(make_lines_df(spark, [good, bad]), strict=True)


def format_genre_flags(*genres):
    return "|".join("1" if genre in genres else "0" for genre in range(19))


def test_parses_catalogue_lines(spark):
    cases = {
        f'+012| "A" |07-Mar-1999||http://a|{format_genre_flags(0, 18)}': (
            "ok",
            12,
            ' "A" ',
            date(1999, 3, 7),
            "http://a",
            [0, 18],
        ),
        f"2||31-Feb-1999|||{format_genre_flags()}||": ("ok", 2, "", None, None, []),
        f"3|Stray|bar|07-Mar-1999||http://c|{format_genre_flags(1)}": (
            "ok",
            3,
            "Stray",
            None,
            None,
            None,
        ),
        "4|D|07-mar-1999": ("ok", 4, "D", None, None, None),
        "5|E|01-Jan-0000": ("ok", 5, "E", None, None, None),
        "6||||": ("field_count", None, None, None, None, None),
        "7.0|G": ("bad_id", None, None, None, None, None),
        "4294967296|H": ("bad_id", None, None, None, None, None),
    }
    assert [
        row[1:]
        for row in collect_sorted_rows(parse_catalogue(make_lines_df(spark, cases)))
    ] == list(cases.values())


def test_duplicate_ids_concatenate_titles_or_keep_last(spark):
    lines_df = make_lines_df(
        spark, ["12|B", "+12|A", "12.0|C", " 12|", "12.5|D", "4294967296|Wide"]
    )

    assert collect_sorted_rows(joined_titles(lines_df)) == [
        (12, 2, "BA"),
        (2**32, 1, "Wide"),
    ]
    assert collect_sorted_rows(last_titles(lines_df)) == [(12, 4, 4, "")]


def test_movie_genres_are_merged_across_complete_lines(spark):
    lines = [
        f"1|A||||{format_genre_flags(3, 5)}",
        f"01|A||||{format_genre_flags(0, 3)}",
        f"2|B||||{format_genre_flags()}",
        f"3|C|C||||{format_genre_flags(1)}",
    ]
    assert collect_sorted_rows(extract_movie_genres(make_lines_df(spark, lines))) == [
        (1, [0, 3, 5])
    ]


@pytest.fixture
def model(spark):
    return FactorModel(
        make_factors_df(spark, {7: [1, 2], 2**32: [0, 0]}),
        make_factors_df(spark, {8: [3, 4]}),
    )


def test_strict_prediction_raises_on_unknown_id(spark, model):
    pairs_df = spark.createDataFrame(
        [(7, 8), (7, 9)], "user_id bigint, movie_id bigint"
    )

    assert collect_sorted_rows(predict(pairs_df, model)) == [
        (7, 8, "ok", 11.0),
        (7, 9, "unknown_movie", None),
    ]
    with pytest.raises(BadInputError, match="unknown_movie"):
        predict(pairs_df, model, strict=True)


def test_format_score_rounds_half_away_from_zero_without_negative_zero(spark):
    cases = {
        0.0625: "0.063",
        -0.0625: "-0.063",
        -0.0004: "0.000",
        -0.0: "0.000",
        5.0: "5.000",
    }
    cases |= {12345678.9: "12345678.900", 1e40: "1" + "0" * 40 + ".000"}
    scores_df = spark.createDataFrame([(score,) for score in cases], "score double")

    assert dict(scores_df.select("score", format_score("score")).collect()) == cases
