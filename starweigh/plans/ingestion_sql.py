"""DuckDB reference queries for the jobs in ``ingestion``."""

_VALIDATED_LINES = """(
    SELECT *, CASE
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN len(fields) <> 4 THEN 'field_count'
        WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}') THEN 'user_id'
        WHEN NOT regexp_full_match(fields[2], '[0-9]{1,18}') THEN 'movie_id'
        WHEN NOT regexp_full_match(fields[3], '-?[0-9]{1,9}([.][0-9]+)?') THEN 'rating'
        WHEN NOT regexp_full_match(fields[4], '-?[0-9]{1,10}') THEN 'ts' END AS reason
    FROM (SELECT *, list_transform(string_split(line, '::'), lambda f: trim(f, ' ')) AS fields
          FROM rating_lines))"""

PARSED_RATINGS = f"""(
    SELECT fields[1]::BIGINT AS user_id, fields[2]::BIGINT AS movie_id,
           fields[3]::DOUBLE AS rating, fields[4]::BIGINT AS ts
    FROM {_VALIDATED_LINES} WHERE reason IS NULL)"""

PARSED_MOVIES = """(
    SELECT trim(parts[1], ' ')::BIGINT AS movie_id, coalesce(parts[2], '') AS title,
           coalesce(array_to_string(parts[3:], '::'), '') AS genres
    FROM (SELECT string_split(line, '::') AS parts FROM movie_lines)
    WHERE regexp_full_match(trim(parts[1], ' '), '[0-9]{1,18}'))"""

KEYED_RATINGS = f"""
SELECT concat_ws(':', user_id, movie_id, rating, ts, occurrence) AS rating_id, *
FROM (SELECT user_id, movie_id, rating + 0 AS rating, ts,
             row_number() OVER (PARTITION BY user_id, movie_id, rating, ts) AS occurrence
      FROM {PARSED_RATINGS})"""

REJECTED_RATING_LINES = f"""
SELECT line_id, file_name, line, reason FROM {_VALIDATED_LINES} WHERE reason IS NOT NULL"""

CATALOG_KEY_CONFLICTS = f"""
WITH listings AS (
    SELECT movie_id, count(*) AS n_lines, count(DISTINCT (title, genres)) AS n_versions
    FROM {PARSED_MOVIES} GROUP BY movie_id),
rated AS (SELECT movie_id, count(*) AS n FROM {PARSED_RATINGS} GROUP BY movie_id)
SELECT movie_id, n_lines, n_versions, coalesce(n, 0) AS n_ratings,
       coalesce(n, 0) * (n_lines - 1) AS extra_rows
FROM listings LEFT JOIN rated USING (movie_id) WHERE n_lines > 1"""
