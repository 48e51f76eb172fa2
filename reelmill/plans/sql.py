"""Reference DuckDB SQL that computes the expected results of the batch job queries from the input tables."""

from reelmill.sql_fragments import (
    EXPORT_DOCUMENTS_CTE,
    LISTINGS,
    NEW_MOVIES,
    LATEST_CREDITS_CTE,
    WAREHOUSE_CAST_CTE,
    json_date,
    json_integer,
    json_length,
    json_text,
    parse_date_sql,
    normalize_text_sql,
    parse_timestamp_sql,
)

DAILY_CATALOG_RUN = f"""
WITH {NEW_MOVIES}, {LATEST_CREDITS_CTE},
movies AS (
    SELECT id, title, media_type, original_language, cast_list FROM stored_movies
    UNION ALL
    SELECT id, title, media_type, original_language, cast_list
    FROM new_movies LEFT JOIN newest_credits ON id = movie_id
)
SELECT id, title, media_type, original_language, credit.original_name AS actor
FROM (SELECT *, unnest(cast_list) AS credit FROM movies)
QUALIFY row_number() OVER (PARTITION BY title, actor ORDER BY id, media_type, original_language) = 1
"""

DAILY_RUN_RESTART = f"""
WITH {NEW_MOVIES}
SELECT id, count(*) AS copies, NULL::DATE AS added_on FROM stored_movies GROUP BY id
UNION ALL
SELECT id, 1, run_date FROM new_movies
"""

INCREMENTAL_CATALOG_RUN = f"""
WITH {NEW_MOVIES}, {LATEST_CREDITS_CTE},
increment AS (
    SELECT id, title, cast_list FROM stored_movies
    WHERE created_at_text IN (SELECT run_date::VARCHAR FROM feed_pages)
       OR created_at::DATE IN (SELECT run_date FROM feed_pages)
    UNION ALL
    SELECT id, title, cast_list FROM new_movies LEFT JOIN newest_credits ON id = movie_id
),
links AS (
    SELECT credit.original_name AS actor, title FROM (SELECT title, unnest(cast_list) AS credit FROM increment)
    EXCEPT FROM acted_in
)
SELECT 'warehouse' AS target, id, title, NULL AS actor FROM increment
WHERE NOT EXISTS (FROM warehouse_movies WHERE id IS NOT DISTINCT FROM increment.id)
UNION ALL
SELECT 'graph', NULL, title, actor FROM links WHERE actor IS NOT NULL AND title IS NOT NULL
"""

HARVEST_NEW_MOVIES = f"""
WITH {NEW_MOVIES}, {LATEST_CREDITS_CTE}
SELECT id, title, release_date AS release_date_text, run_date::VARCHAR AS created_at_text,
       nullif(len(cast_list), 0)::INT AS cast_size, nullif(len(crew_list), 0)::INT AS crew_size,
       CASE WHEN len(cast_list) > 0
            THEN coalesce(list_aggregate([credit.original_name FOR credit IN cast_list], 'string_agg', '|'), '')
       END AS cast_names,
       CASE WHEN len(crew_list) > 0
            THEN coalesce(list_aggregate([credit.job FOR credit IN crew_list], 'string_agg', '|'), '')
       END AS crew_jobs
FROM new_movies LEFT JOIN newest_credits ON id = movie_id
"""

HARVEST_KEEP_REPEATS = f"""
WITH {NEW_MOVIES}
SELECT feed_id, run_date, page, slot, id, title FROM unseen_entries
QUALIFY run_date = min(run_date) OVER (PARTITION BY id)
"""

HARVEST_BACKFILL_LEDGER = f"""
WITH {NEW_MOVIES}
SELECT run_date, runs,
       (SELECT count(*) FROM used_pages WHERE run_date = dates.run_date) AS pages_used,
       (SELECT count(*) FROM used_entries WHERE run_date = dates.run_date) AS entries,
       (SELECT count(DISTINCT [id]) FROM used_entries WHERE run_date = dates.run_date) AS distinct_ids,
       (SELECT count(*) FROM new_movies WHERE run_date = dates.run_date) AS inserted,
       (SELECT count(*) FROM new_movies WHERE run_date <= dates.run_date)
           + (SELECT count(*) FROM stored_movies) AS store_rows
FROM (SELECT run_date, count(DISTINCT feed_id) AS runs FROM feed_pages GROUP BY run_date) AS dates
"""

CREDITS_FLAT_TABLE = f"""
WITH {LATEST_CREDITS_CTE}
SELECT movie_id, 'cast' AS kind, slot, credit.original_name, credit.known_for_department AS detail
FROM (SELECT *, unnest(cast_list) AS credit, generate_subscripts(cast_list, 1)::INT AS slot FROM newest_credits)
WHERE credit IS NOT NULL
UNION ALL
SELECT movie_id, 'crew', slot, credit.original_name, credit.job
FROM (SELECT *, unnest(crew_list) AS credit, generate_subscripts(crew_list, 1)::INT AS slot FROM newest_credits)
WHERE credit IS NOT NULL
"""

TYPE_RUN_DATES = f"""
SELECT doc_id, created_at, release_date, created_at_text, release_date_text, 'untouched' AS outcome
FROM stored_movies WHERE created_at_text IS DISTINCT FROM '2024-03-01'
UNION ALL
SELECT doc_id, TIMESTAMP '2024-03-01', parsed, NULL, CASE WHEN parsed IS NULL THEN release_date_text END,
       CASE WHEN parsed IS NULL AND release_date_text IS NOT NULL THEN 'bad_release' ELSE 'typed' END
FROM (SELECT *, {parse_date_sql("release_date_text")} AS parsed FROM stored_movies)
WHERE created_at_text = '2024-03-01'
"""

EXPORT_STORE_JSON = """
SELECT id, title, overview, len(cast_list)::INT AS cast_size,
       coalesce(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), created_at_text) AS created_value,
       coalesce(strftime(release_date, '%Y-%m-%dT%H:%M:%S.%gZ'), release_date_text) AS release_value,
       (created_at IS NOT NULL)::INT + (release_date IS NOT NULL)::INT AS wrapped_dates
FROM stored_movies
"""

EXPORT_TO_LAKE = f"""
WITH {EXPORT_DOCUMENTS_CTE}
SELECT line_id, status, {json_integer("id")} AS id, {json_text("title")} AS title,
       {json_integer("vote_count")} AS vote_count, {json_length("cast")} AS cast_size,
       {json_date("created_at")} AS created_at, {json_date("release_date")} AS release_date
FROM export_documents
"""

WAREHOUSE_CREATE_OR_LOAD = f"""
SELECT id, title, media_type, vote_count,
       {parse_timestamp_sql("created_at")} AS created_at, {parse_timestamp_sql("release_date")} AS release_date,
       len(cast_list)::INT AS cast_size, cast_list[1].known_for_department AS first_department
FROM lake_movies
"""

WAREHOUSE_APPEND_LOAD = f"""
SELECT id, title, created_at, release_date, len(cast_list)::INT AS cast_size FROM warehouse_movies
UNION ALL
SELECT id, title, {parse_timestamp_sql("created_at")}, {parse_timestamp_sql("release_date")}, len(cast_list)::INT FROM lake_movies
"""

STORE_TO_WAREHOUSE = f"""
SELECT id, title, original_title, vote_count,
       coalesce(date_trunc('millisecond', created_at), {parse_date_sql("created_at_text")}) AS created_at,
       coalesce(date_trunc('millisecond', release_date), {parse_date_sql("release_date_text")}) AS release_date,
       len(cast_list)::INT AS cast_size, len(crew_list)::INT AS crew_size
FROM stored_movies
"""

CONFORM_DECLARED_TYPES = f"""
SELECT lake.id AS source_id, lake.id::DOUBLE AS id, lake.id::DOUBLE::HUGEINT = lake.id AS id_exact,
       vote_count::DOUBLE AS vote_count, genre_ids[1]::DOUBLE AS first_genre,
       created AS created_at, released AS release_date,
       (lake.created_at IS NOT NULL AND created IS NULL)::INT
           + (lake.release_date IS NOT NULL AND released IS NULL)::INT AS bad_dates
FROM (SELECT *, {parse_timestamp_sql("created_at")} AS created, {parse_timestamp_sql("release_date")} AS released FROM lake_movies) AS lake
"""

WAREHOUSE_DAY_TYPE_LAYOUT = """
SELECT created_at::DATE AS created_day, nullif(media_type, '') AS media_type, count(*) AS row_count,
       count(DISTINCT id) AS distinct_ids, min(id) AS least_id, max(id) AS greatest_id
FROM warehouse_movies GROUP BY 1, 2
"""

REFRESH_MOVIE_METRICS = f"""
WITH {LISTINGS},
fresh AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_id DESC, slot) = 1)
SELECT held.id, held.title, coalesce(fresh.popularity, held.popularity) AS popularity,
       coalesce(fresh.vote_average, held.vote_average) AS vote_average,
       coalesce(fresh.vote_count, held.vote_count) AS vote_count,
       CASE WHEN fresh.id IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM warehouse_movies AS held LEFT JOIN fresh ON held.id = fresh.id
UNION ALL
SELECT id, title, popularity, vote_average, vote_count, 'inserted' FROM fresh ANTI JOIN warehouse_movies USING (id)
"""

STORE_COMPACTION = """
SELECT doc_id, id, title, CASE WHEN id IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY id) - 1 END AS removed
FROM stored_movies
QUALIFY id IS NULL OR doc_id = min(doc_id) OVER (PARTITION BY id)
"""

BACKFILL_MISSING_CREDITS = f"""
WITH {LATEST_CREDITS_CTE}
SELECT doc_id, id,
       CASE WHEN len(held.cast_list) > 0 THEN 0 ELSE coalesce(len(fresh.cast_list), 0) END::INT AS cast_added,
       CASE WHEN len(held.crew_list) > 0 THEN 0 ELSE coalesce(len(fresh.crew_list), 0) END::INT AS crew_added
FROM stored_movies AS held JOIN newest_credits AS fresh ON id = movie_id
WHERE cast_added + crew_added > 0
"""

ACTOR_CSV_EXPORT = f"""
WITH {WAREHOUSE_CAST_CTE}
SELECT id, title, media_type, original_language, actor FROM warehouse_cast
QUALIFY row_number() OVER (PARTITION BY title, actor ORDER BY id, media_type, original_language) = 1
"""

GRAPH_LOAD = """
WITH links AS (SELECT actor, title FROM cast_rows WHERE actor IS NOT NULL AND title IS NOT NULL)
SELECT kind, actor, title, bool_and(delivered) AS is_new
FROM (
    SELECT 'ACTED_IN' AS kind, actor, title, true AS delivered FROM links
    UNION ALL SELECT 'ACTED_IN', actor, title, false FROM acted_in
    UNION ALL SELECT 'Movie', NULL, title, true FROM links
    UNION ALL SELECT 'Movie', NULL, title, false FROM movie_nodes
    UNION ALL SELECT 'Actor', actor, NULL, true FROM links
    UNION ALL SELECT 'Actor', name, NULL, false FROM actor_nodes
)
GROUP BY ALL
"""

EDGE_ENDPOINT_MATCH = """
SELECT actor, title,
       CASE WHEN title NOT IN (FROM movie_nodes) AND actor NOT IN (FROM actor_nodes) THEN 'no_nodes'
            WHEN title NOT IN (FROM movie_nodes) THEN 'no_movie'
            WHEN actor NOT IN (FROM actor_nodes) THEN 'no_actor'
            WHEN EXISTS (FROM acted_in WHERE actor = pairs.actor AND title = pairs.title) THEN 'present'
            ELSE 'added' END AS outcome,
       source_rows
FROM (SELECT actor, title, count(*) AS source_rows FROM cast_rows GROUP BY ALL) AS pairs
WHERE actor IS NOT NULL AND title IS NOT NULL
"""

_WAREHOUSE_LINKS = f"""{WAREHOUSE_CAST_CTE},
links AS (SELECT DISTINCT actor, title FROM warehouse_cast WHERE actor IS NOT NULL AND title IS NOT NULL)"""

WAREHOUSE_TO_GRAPH = f"""
WITH {_WAREHOUSE_LINKS}
SELECT 'Actor' AS kind, actor AS name, count(*) AS degree FROM links GROUP BY actor
UNION ALL
SELECT 'Movie', title, count(*) FROM links GROUP BY title
"""

GRAPH_SYNC_DELTA = f"""
WITH {_WAREHOUSE_LINKS}
SELECT *, 'add' AS action FROM (FROM links EXCEPT FROM acted_in)
UNION ALL
SELECT *, 'delete' FROM (FROM acted_in EXCEPT FROM links)
"""

GRAPH_REPAIR = """
SELECT kind, name, count(DISTINCT neighbour) AS degree
FROM (
    SELECT 'Actor' AS kind, actor AS name, title AS neighbour FROM acted_in
    UNION ALL SELECT 'Movie', title, actor FROM acted_in
    UNION ALL SELECT 'Actor', name, NULL FROM actor_nodes
    UNION ALL SELECT 'Movie', title, NULL FROM movie_nodes
)
GROUP BY ALL
"""

GRAPH_MERGE_SPELLINGS = f"""
SELECT first(actor ORDER BY own_titles DESC, actor) AS actor, count(DISTINCT actor) AS spellings,
       count(DISTINCT title) AS titles
FROM (
    SELECT *, {normalize_text_sql("actor")} AS form, count(DISTINCT title) OVER (PARTITION BY actor) AS own_titles
    FROM (SELECT actor, title FROM acted_in UNION ALL SELECT name, NULL FROM actor_nodes)
)
WHERE form <> '' GROUP BY form HAVING spellings > 1
"""

CREW_GRAPH_EDGES = f"""
WITH {_WAREHOUSE_LINKS},
crew AS (
    SELECT credit.original_name AS person, credit.job, title, min(id) AS movie_id
    FROM (SELECT id, title, unnest(crew_list) AS credit FROM warehouse_movies) GROUP BY ALL
)
SELECT *, EXISTS (FROM links WHERE actor = person AND title = crew.title) AS also_acted
FROM crew WHERE person IS NOT NULL AND job IS NOT NULL AND title IS NOT NULL
"""

GRAPH_KEYED_BY_IDS = f"""
WITH {LATEST_CREDITS_CTE},
members AS (
    SELECT movie_id, credit.* FROM (SELECT movie_id, unnest(cast_list) AS credit FROM newest_credits)
    WHERE credit.person_id IS NOT NULL
),
spellings AS (
    SELECT person_id, original_name AS actor FROM members WHERE original_name IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, original_name) = 1
)
SELECT person_id, movie_id, actor, count(*) AS roles, min(billing) AS billing
FROM members LEFT JOIN spellings USING (person_id) GROUP BY ALL
"""

GRAPH_BULK_IMPORT_FILES = """
WITH nodes AS (
    SELECT *, row_number() OVER (ORDER BY kind, name) - 1 AS number
    FROM (
        SELECT 'Actor' AS kind, name FROM actor_nodes UNION SELECT 'Actor', actor FROM acted_in
        UNION SELECT 'Movie', title FROM movie_nodes UNION SELECT 'Movie', title FROM acted_in
    )
)
SELECT DISTINCT one.number AS start_id, two.number AS end_id, actor, title
FROM acted_in
JOIN nodes AS one ON one.kind = 'Actor' AND one.name = actor
JOIN nodes AS two ON two.kind = 'Movie' AND two.name = title
"""

WITHDRAW_MOVIES = """
WITH movies AS (
    SELECT 'stored_movies' AS table_name, id, adult, title, cast_list FROM stored_movies
    UNION ALL SELECT 'warehouse_movies', id, adult, title, cast_list FROM warehouse_movies
), marked AS (
    SELECT *, id IS NOT NULL AND bool_or(adult IS TRUE) OVER (PARTITION BY id) AS withdrawn FROM movies
), unsupported AS (
    SELECT credit.original_name AS actor, title
    FROM (SELECT title, withdrawn, unnest(cast_list) AS credit FROM marked) GROUP BY ALL HAVING bool_and(withdrawn)
), edges AS (
    SELECT actor, title, unsupported.actor IS NOT NULL AS lost FROM acted_in LEFT JOIN unsupported USING (actor, title)
)
SELECT table_name, id, NULL::VARCHAR AS actor, NULL::VARCHAR AS title, count(*) AS removed
FROM marked WHERE withdrawn GROUP BY table_name, id
UNION ALL
SELECT 'acted_in', NULL, actor, title, count(*) FROM edges WHERE lost GROUP BY actor, title
UNION ALL
SELECT 'movie_nodes', NULL, NULL, title, count(*) FROM movie_nodes
WHERE title IN (SELECT title FROM edges GROUP BY title HAVING bool_and(lost)) GROUP BY title
UNION ALL
SELECT 'actor_nodes', NULL, name, NULL, count(*) FROM actor_nodes
WHERE name IN (SELECT actor FROM edges GROUP BY actor HAVING bool_and(lost)) GROUP BY name
"""
