"""DuckDB reference queries for the streaming jobs' expected results once all input rows have arrived."""

from reelmill.sql_fragments import (
    EXPORT_DOCUMENTS_CTE,
    LISTINGS,
    LATEST_CREDITS_CTE,
    json_integer,
    json_length,
    json_text,
)

STREAM_NEW_MOVIES = f"""
WITH {LISTINGS}
SELECT id, title, fetch_id, run_date FROM listings ANTI JOIN stored_movies USING (id) WHERE page BETWEEN 1 AND 24
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_id, slot) = 1
"""

STREAM_LATEST_CREDITS = f"""
WITH {LATEST_CREDITS_CTE}
SELECT movie_id, fetch_id, fetched_at, nullif(len(cast_list), 0)::INT AS cast_size,
       nullif(len(crew_list), 0)::INT AS crew_size, cast_list[1].original_name AS lead_actor
FROM newest_credits
"""

STREAM_EXPORT_INGEST = f"""
WITH {EXPORT_DOCUMENTS_CTE}
SELECT line_id, status, {json_integer("id")} AS id, {json_text("title")} AS title,
       {json_length("cast")} AS cast_size
FROM export_documents
"""

STREAM_GRAPH_MERGE = """
SELECT actor, title, count(*) = count(exported_at) AS is_new,
       min(exported_at) AS first_delivered, max(exported_at) AS last_delivered
FROM (SELECT actor, title, exported_at FROM cast_rows UNION ALL SELECT actor, title, NULL FROM acted_in)
WHERE actor IS NOT NULL AND title IS NOT NULL GROUP BY actor, title
"""

STREAM_LISTING_CREDIT_MATCH = f"""
WITH {LISTINGS}
SELECT listings.fetch_id AS page_fetch_id, listings.id, min(response.fetch_id) AS credit_fetch_id,
       arg_min(coalesce(len(cast_list), 0), response.fetch_id)::INT AS cast_size
FROM listings LEFT JOIN credit_responses AS response
  ON response.id IS NOT NULL AND response.feed_id = listings.feed_id AND movie_id = listings.id
 AND response.fetched_at BETWEEN listings.fetched_at AND listings.fetched_at + INTERVAL 10 MINUTE
GROUP BY listings.fetch_id, listings.id
"""

STREAM_FETCH_HEALTH = """
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (success IS FALSE) AS failures,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late,
       coalesce(sum(len(results)), 0)::BIGINT AS entries
FROM (SELECT DISTINCT ON (fetch_id) * FROM feed_pages) GROUP BY 1
"""

STREAM_DAILY_TOP_MOVIES = f"""
WITH {LISTINGS}
SELECT run_date, row_number() OVER (PARTITION BY run_date ORDER BY feeds DESC, best_page, id)::INT AS place,
       id, feeds, best_page
FROM (
    SELECT run_date, id, count(DISTINCT feed_id) AS feeds, min(page) AS best_page
    FROM listings WHERE page BETWEEN 1 AND 24 GROUP BY ALL
)
QUALIFY place <= 10
"""
