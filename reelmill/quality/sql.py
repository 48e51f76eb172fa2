"""DuckDB reference queries that define each audit's expected output from the input tables."""

from pyspark.sql.types import ArrayType, StringType, StructField

from reelmill.schemas import MOVIE
from reelmill.sql_fragments import (
    DATE_PATTERN,
    EXPORT_DOCUMENTS_CTE,
    KEPT_PAGES,
    LISTINGS,
    LATEST_CREDITS_CTE,
    WAREHOUSE_CAST_CTE,
    json_integer,
    parse_date_sql,
    normalize_text_sql,
)

RUN_PAGE_CUTOFFS = f"""
WITH {KEPT_PAGES},
stops AS (
    SELECT feed_id, run_date, least(min(page) FILTER (success IS FALSE), 25) AS stop_page
    FROM kept_pages GROUP BY ALL
),
requests AS (SELECT feed_id, run_date, count(DISTINCT fetch_id) AS asked FROM feed_pages GROUP BY ALL)
SELECT feed_id, run_date, stop_page,
       CASE WHEN stop_page < 25 THEN 'failure' WHEN max(page) >= 25 THEN 'limit' ELSE 'unfinished'
       END AS stop_reason,
       count(*) FILTER (page >= 1 AND page < stop_page) AS pages_used,
       coalesce(max(page) FILTER (page >= 1 AND page < stop_page), 0) - pages_used AS pages_missing,
       count(*) FILTER (page > stop_page) AS pages_ignored, asked - count(*) AS retries
FROM kept_pages JOIN stops USING (feed_id, run_date) JOIN requests USING (feed_id, run_date)
GROUP BY feed_id, run_date, stop_page, asked
"""

CREDITS_COVERAGE_AUDIT = f"""
WITH {LISTINGS}, {LATEST_CREDITS_CTE},
counted AS (
    SELECT listed.id, count(DISTINCT fetch_id) AS responses,
           count(DISTINCT fetch_id) FILTER (response.id IS NULL) AS errors
    FROM (SELECT DISTINCT id FROM listings) AS listed
    LEFT JOIN credit_responses AS response ON listed.id = movie_id GROUP BY listed.id
)
SELECT id, responses, errors,
       CASE WHEN responses = 0 THEN 'never_fetched' WHEN responses = errors THEN 'only_errors'
            WHEN len(cast_list) > 0 AND len(crew_list) > 0 THEN 'complete'
            WHEN len(cast_list) > 0 THEN 'no_crew' WHEN len(crew_list) > 0 THEN 'no_cast'
            ELSE 'no_credits' END AS status
FROM counted LEFT JOIN newest_credits ON id = movie_id
"""

STORE_READINESS_BY_DAY = f"""
WITH documents AS (
    SELECT doc_id, created_at, coalesce(created_at, {parse_date_sql("created_at_text")})::DATE AS run_date
    FROM stored_movies
)
SELECT run_date, count(created_at) AS typed, count(doc_id) - typed AS untyped,
       CASE WHEN untyped > 0 THEN 'pending' WHEN typed > 0 THEN 'done' ELSE 'empty' END AS state
FROM documents FULL JOIN (SELECT DISTINCT run_date FROM feed_pages) USING (run_date)
WHERE run_date IS NOT NULL GROUP BY run_date
"""

DATE_TEXT_AUDIT = f"""
SELECT *, CASE WHEN date_text = '' THEN 'empty' WHEN regexp_full_match(date_text, '{DATE_PATTERN}')
               THEN 'no_such_day' ELSE 'bad_format' END AS reason
FROM (
    SELECT doc_id, 'created_at' AS field, created_at_text AS date_text FROM stored_movies
    UNION ALL SELECT doc_id, 'release_date', release_date_text FROM stored_movies
)
WHERE date_text IS NOT NULL AND {parse_date_sql("date_text")} IS NULL
"""

EXPORT_SCHEMA_PROFILE = f"""
WITH {EXPORT_DOCUMENTS_CTE},
members AS (
    SELECT line_id, item.key AS field, lower(item.type) AS kind FROM export_objects, json_each(text) AS item
    QUALIFY row_number() OVER (PARTITION BY line_id, item.key ORDER BY item.id DESC) = 1
)
SELECT field,
       CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
            ELSE kind END AS json_type,
       count(*) AS line_count, min(line_id) AS first_line_id,
       field IN ('adult', 'backdrop_path', 'cast', 'created_at', 'crew', 'genre_ids', 'id', 'media_type',
                 'original_language', 'original_title', 'overview', 'popularity', 'poster_path',
                 'release_date', 'title', 'video', 'vote_average', 'vote_count') AS declared
FROM members GROUP BY ALL
"""

STAGE_RECONCILIATION = f"""
WITH {EXPORT_DOCUMENTS_CTE}
SELECT id, count(*) FILTER (stage = 1) AS store_rows, count(*) FILTER (stage = 2) AS export_rows,
       count(*) FILTER (stage = 3) AS lake_rows, count(*) FILTER (stage = 4) AS warehouse_rows,
       CASE WHEN export_rows <> store_rows THEN 'export' WHEN lake_rows <> export_rows THEN 'lake'
            WHEN warehouse_rows <> lake_rows THEN 'warehouse' END AS first_gap
FROM (
    SELECT id, 1 AS stage FROM stored_movies
    UNION ALL SELECT {json_integer("id")}, 2 FROM export_documents WHERE status = 'loaded'
    UNION ALL SELECT id, 3 FROM lake_movies
    UNION ALL SELECT id, 4 FROM warehouse_movies
)
GROUP BY id
"""


def _column_diff_sql(name: str) -> str:
    value = (
        f"coalesce({name}, [])" if isinstance(MOVIE[name].dataType, ArrayType) else name
    )
    old, new = (
        f"SELECT id, {value} FROM {table}"
        for table in ("warehouse_movies", "lake_movies")
    )
    return f"SELECT id, '{name}' AS name FROM (({old} EXCEPT {new}) UNION ALL ({new} EXCEPT {old}))"


_COMPARED_COLUMNS = (
    "cast_list",
    "crew_list",
    "genre_ids",
    "popularity",
    "title",
    "vote_average",
    "vote_count",
)

SNAPSHOT_DIFF = f"""
SELECT id, change, CASE WHEN change = 'changed' THEN string_agg(name, ',' ORDER BY name) END AS changed_columns
FROM (
    SELECT *, CASE WHEN NOT EXISTS (FROM warehouse_movies WHERE id = differing.id) THEN 'added'
                   WHEN NOT EXISTS (FROM lake_movies WHERE id = differing.id) THEN 'removed'
                   ELSE 'changed' END AS change
    FROM ({" UNION ".join(map(_column_diff_sql, _COMPARED_COLUMNS))}) AS differing WHERE id IS NOT NULL
)
GROUP BY id, change
"""


def _column_profile_sql(field: StructField) -> str:
    name = field.name
    length = (
        f"len({name})"
        if isinstance(field.dataType, ArrayType | StringType)
        else "NULL::INT"
    )
    distinct = (
        "NULL" if isinstance(field.dataType, ArrayType) else f"count(DISTINCT {name})"
    )
    return f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER ({length} = 0) AS empty_count, {distinct} AS distinct_count,
           max({length})::INT AS max_length
    FROM warehouse_movies
    """


WAREHOUSE_COLUMN_PROFILE = "UNION ALL".join(map(_column_profile_sql, MOVIE))

WAREHOUSE_VALIDATION = """
SELECT id, title, concat_ws(',',
    CASE WHEN id IS NULL THEN 'null_id' END,
    CASE WHEN count(id) OVER (PARTITION BY id) > 1 THEN 'repeated_id' END,
    CASE WHEN title IS NULL THEN 'null_title' END,
    CASE WHEN created_at IS NULL THEN 'null_created_at' END,
    CASE WHEN len([1 FOR credit IN cast_list IF credit.original_name IS NULL]) > 0 THEN 'unnamed_cast' END
) AS faults
FROM warehouse_movies QUALIFY faults <> ''
"""

TITLE_COLLISIONS = f"""
WITH {WAREHOUSE_CAST_CTE},
titles AS (
    SELECT title, count(DISTINCT id) AS movies, min(id) AS least_id FROM warehouse_movies
    WHERE title IS NOT NULL GROUP BY title HAVING movies > 1
),
credits AS (
    SELECT title, actor, count(DISTINCT id) AS ids FROM warehouse_cast
    WHERE id IS NOT NULL AND actor IS NOT NULL GROUP BY ALL
)
SELECT title, movies, least_id, count(actor) AS actors, count(*) FILTER (ids > 1) AS shared_actors,
       coalesce(sum(ids - 1), 0)::BIGINT AS lost_credits
FROM titles LEFT JOIN credits USING (title) GROUP BY ALL
"""

ACTOR_NAMESAKES = """
SELECT credit.original_name AS actor, count(DISTINCT credit.person_id) AS people,
       min(credit.person_id) AS least_person_id, count(DISTINCT movie_id) AS movies
FROM (SELECT movie_id, unnest(cast_list) AS credit FROM credit_responses WHERE id IS NOT NULL)
WHERE credit.person_id IS NOT NULL AND credit.original_name IS NOT NULL
GROUP BY 1 HAVING people > 1
"""

ACTOR_NAME_VARIANTS = f"""
SELECT *, first_value(actor) OVER (PARTITION BY normal_form ORDER BY titles DESC, actor) AS preferred
FROM (
    SELECT actor, {normalize_text_sql("actor")} AS normal_form, count(DISTINCT title) AS titles
    FROM cast_rows GROUP BY actor
)
WHERE normal_form <> '' QUALIFY count(*) OVER (PARTITION BY normal_form) > 1
"""

DUPLICATE_MOVIES = f"""
SELECT *, min(id) OVER film AS canonical_id, count(*) OVER film AS group_size
FROM (
    SELECT DISTINCT {normalize_text_sql("original_title")} AS normal_title, release_date::DATE AS release_day, id
    FROM warehouse_movies WHERE id IS NOT NULL AND release_date IS NOT NULL
)
WHERE normal_title <> '' WINDOW film AS (PARTITION BY normal_title, release_day) QUALIFY group_size > 1
"""

CANONICAL_MOVIE_IDS = f"""
WITH RECURSIVE doubles AS ({DUPLICATE_MOVIES}),
links AS (SELECT id, canonical_id AS other FROM doubles UNION SELECT canonical_id, id FROM doubles),
same_film(id, reached) AS (
    SELECT id, id FROM warehouse_movies WHERE id IS NOT NULL
    UNION SELECT same_film.id, other FROM same_film JOIN links ON links.id = reached
)
SELECT id, min(reached) AS film_id, count(*) AS ids FROM same_film GROUP BY id
"""

GRAPH_INTEGRITY_AUDIT = """
WITH movies AS (SELECT NULL::VARCHAR AS actor, title, count(*) AS copies FROM movie_nodes GROUP BY title),
actors AS (SELECT name AS actor, NULL::VARCHAR AS title, count(*) AS copies FROM actor_nodes GROUP BY name),
edges AS (SELECT actor, title, count(*) AS copies FROM acted_in GROUP BY ALL)
SELECT 'repeated_movie' AS problem, * FROM movies WHERE copies > 1
UNION ALL SELECT 'repeated_actor', * FROM actors WHERE copies > 1
UNION ALL SELECT 'repeated_edge', * FROM edges WHERE copies > 1
UNION ALL SELECT 'orphan_movie', * FROM movies WHERE title NOT IN (SELECT title FROM acted_in)
UNION ALL SELECT 'orphan_actor', * FROM actors WHERE actor NOT IN (SELECT actor FROM acted_in)
UNION ALL SELECT 'edge_without_movie', * FROM edges WHERE title NOT IN (FROM movie_nodes)
UNION ALL SELECT 'edge_without_actor', * FROM edges WHERE actor NOT IN (FROM actor_nodes)
"""

APPROX_HOT_GRAPH_KEYS = """
SELECT kind, name, count(*) AS row_estimate
FROM (SELECT 'Actor' AS kind, actor AS name FROM cast_rows UNION ALL SELECT 'Movie', title FROM cast_rows)
WHERE name IS NOT NULL GROUP BY ALL HAVING 1000 * count(*) >= (SELECT count(*) FROM cast_rows)
"""
