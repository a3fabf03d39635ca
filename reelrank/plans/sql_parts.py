"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB queries."""

DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def parse_integer(expr: str, sql_type: str = "INTEGER") -> str:
    """Return SQL that parses an optionally signed integer, yielding null if malformed or outside ``sql_type``'s range."""
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {sql_type}) END)::BIGINT"


def dot(left: str, right: str) -> str:
    """Return SQL for the dot product of two 5-element vectors, summed left to right."""
    return "(" + " + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(1, 6)) + ")"


def cosine(left: str, right: str) -> str:
    """Return SQL for the cosine similarity of two vectors, yielding null if either is a zero vector."""
    return f"({dot(left, right)} / nullif(sqrt({dot(left, left)}) * sqrt({dot(right, right)}), 0))"


def format_score(score: str) -> str:
    """Return SQL that formats a score to three decimal places, matching the reports."""
    return f"round({score}, 3)::DECIMAL(18, 3)::VARCHAR"


def _parsed_lines_cte(
    name: str,
    fields_expr: str,
    field_count_check: str,
    user_expr: str,
    movie_expr: str,
    suffix_pattern: str,
) -> str:
    return f"""{name} AS (
    SELECT line_no, file_name, line, f[4] AS time_field, status, CASE WHEN status = 'ok' THEN u END AS user_id,
        CASE WHEN status = 'ok' THEN m END AS movie_id, CASE WHEN status = 'ok' THEN r END AS rating
    FROM (
        SELECT *, {fields_expr} AS f, {parse_integer(user_expr)} AS u, {parse_integer(movie_expr)} AS m,
            CASE WHEN regexp_full_match(f[3], ' *{DECIMAL}{suffix_pattern} *')
                THEN TRY_CAST(trim(f[3], ' dDfF') AS DOUBLE) END AS r,
            CASE WHEN NOT {field_count_check} THEN 'field_count' WHEN u IS NULL THEN 'bad_user'
                WHEN m IS NULL THEN 'bad_movie' WHEN isfinite(r) THEN 'ok' ELSE 'bad_rating' END AS status
        FROM rating_lines))"""


PARSED_STRICT = _parsed_lines_cte(
    "parsed",
    "string_split(rtrim(line, chr(9)), chr(9))",
    "len(f) = 4",
    "f[1]",
    "f[2]",
    "[dDfF]?",
)
PARSED_LENIENT = _parsed_lines_cte(
    "parsed",
    "string_split(line, chr(9))",
    "len(f) >= 3",
    "trim(f[1], ' ')",
    "trim(f[2], ' ')",
    "",
)

CATALOGUE = f"""catalogue AS (
    SELECT line_no, line, string_split(rtrim(line, '|'), '|') AS f, {parse_integer("f[1]")} AS movie_id,
        CASE WHEN len(f) < 2 THEN 'field_count' WHEN movie_id IS NULL THEN 'bad_id' ELSE 'ok' END AS status
    FROM movie_lines)"""

TITLES = f"""titles AS (
    SELECT {parse_integer("f[1]", "BIGINT")} AS movie_id, count(*) AS n_titles,
        string_agg(f[2], '' ORDER BY line_no) AS title
    FROM (SELECT line_no, string_split(rtrim(line, '|'), '|') AS f FROM movie_lines)
    WHERE len(f) >= 2 GROUP BY 1)"""

LAST_TITLES = f"""last_titles AS (
    SELECT id::BIGINT AS movie_id, count(*) AS n_lines, max(line_no) AS line_no, arg_max(f[2], line_no) AS title
    FROM (SELECT line_no, string_split(line, '|') AS f, TRY_CAST(f[1] AS DOUBLE) AS id FROM movie_lines)
    WHERE len(f) >= 2 AND regexp_full_match(f[1], ' *{DECIMAL} *')
        AND id = floor(id) AND id BETWEEN -2147483648 AND 2147483647
    GROUP BY 1)"""

GENRES = f"""genres AS (
    SELECT DISTINCT {parse_integer("f[1]", "BIGINT")} AS movie_id, genre::INTEGER AS genre
    FROM (SELECT string_split(line, '|') AS f, unnest(range(19)) AS genre FROM movie_lines)
    WHERE len(f) = 24 AND f[6 + genre] = '1' AND movie_id IS NOT NULL)"""

VALID_RATINGS = """valid AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5)"""

TIMESTAMPED_RATINGS = (
    f"{VALID_RATINGS}, timed AS (SELECT * FROM valid WHERE rated_at IS NOT NULL)"
)

VOTES = f"{VALID_RATINGS}, votes AS (SELECT user_id, movie_id, count(*) AS n, avg(rating) AS vote FROM valid GROUP BY ALL)"

SCORES = f"""scores AS NOT MATERIALIZED (
    SELECT u.id AS user_id, m.id AS movie_id, {dot("u.features", "m.features")} AS score
    FROM user_factors u, movie_factors m)"""

MOVIE_RANK = (
    "row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INTEGER"
)
USER_RANK = (
    "row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id)::INTEGER"
)
TOP_MOVIES = (
    f"top_movies AS (SELECT *, {MOVIE_RANK} AS rank FROM scores QUALIFY rank <= 10)"
)
TOP_USERS = (
    f"top_users AS (SELECT *, {USER_RANK} AS rank FROM scores QUALIFY rank <= 10)"
)

REQUESTS = f"""calls AS (SELECT DISTINCT *, {parse_integer("input_id")} AS id FROM rec_requests),
user_calls AS (SELECT request_id, requested_at, id AS user_id FROM calls WHERE recommend_type = '--U'),
movie_calls AS (SELECT request_id, id AS movie_id FROM calls WHERE recommend_type = '--M')"""

JOIN_FACTORS = "LEFT JOIN user_factors u ON u.id = user_id LEFT JOIN movie_factors m ON m.id = movie_id"
PREDICTION = dot("u.features", "m.features")
