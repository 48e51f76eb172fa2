"""DuckDB reference queries over the input tables that define the expected output of the exact reports."""

from reelmill.sql_fragments import LISTINGS, USED_ENTRIES, WAREHOUSE_CAST_CTE

CATALOG_GROWTH = """
WITH movies AS (
    SELECT id, min(created_at)::DATE AS created_day FROM warehouse_movies
    WHERE id IS NOT NULL AND created_at IS NOT NULL GROUP BY id
),
calendar AS (
    SELECT unnest(generate_series(min(created_day), max(created_day), INTERVAL 1 DAY))::DATE AS today FROM movies
)
SELECT today AS created_day,
       (SELECT count(*) FROM movies WHERE created_day = today) AS added,
       (SELECT count(*) FROM movies WHERE created_day BETWEEN today - 6 AND today) AS added_7d,
       (SELECT count(*) FROM movies WHERE created_day <= today) AS total
FROM calendar
"""

GENRE_YEAR_STATS = """
WITH genres AS (SELECT DISTINCT id, unnest(genre_ids) AS genre_id FROM warehouse_movies),
years AS (SELECT id, year(min(release_date))::INT AS release_year FROM warehouse_movies GROUP BY id),
figures AS (
    SELECT id, vote_count, vote_average FROM warehouse_movies WHERE vote_count > 0 AND vote_average BETWEEN 0 AND 10
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY vote_count DESC, vote_average DESC) = 1
)
SELECT genre_id, release_year, count(*) AS movies, coalesce(sum(vote_count), 0)::BIGINT AS votes,
       sum(vote_count * vote_average) / sum(vote_count) AS mean_rating
FROM genres JOIN years USING (id) LEFT JOIN figures USING (id)
WHERE genre_id IS NOT NULL AND release_year IS NOT NULL
GROUP BY GROUPING SETS ((genre_id, release_year), (genre_id))
"""

TOP_RATED_BY_LANGUAGE = """
WITH movies AS (
    SELECT * FROM warehouse_movies
    WHERE id IS NOT NULL AND original_language IS NOT NULL AND vote_count >= 50 AND vote_average BETWEEN 0 AND 10
    QUALIFY row_number() OVER (
        PARTITION BY original_language, id ORDER BY vote_count DESC, vote_average DESC, title DESC NULLS LAST
    ) = 1
)
SELECT original_language,
       row_number() OVER (PARTITION BY original_language ORDER BY vote_average DESC, vote_count DESC, id)::INT
           AS place,
       id, title, vote_average, vote_count
FROM movies QUALIFY place <= 10
"""

ACTOR_CAREERS = f"""
WITH {WAREHOUSE_CAST_CTE},
years AS (SELECT id, year(min(release_date))::INT AS released FROM warehouse_movies GROUP BY id),
roles AS (
    SELECT *, released - lag(released) OVER (PARTITION BY actor ORDER BY released) AS gap
    FROM warehouse_cast JOIN years USING (id) WHERE actor IS NOT NULL
)
SELECT actor, count(DISTINCT id) AS movies, count(DISTINCT id) FILTER (slot = 1) AS lead_roles,
       min(released) AS first_year, max(released) AS last_year, nullif(max(gap), 0) AS longest_gap
FROM roles GROUP BY actor
"""

DIRECTOR_ACTOR_PAIRS = f"""
WITH {WAREHOUSE_CAST_CTE},
directed AS (
    SELECT DISTINCT id, credit.original_name AS director
    FROM (SELECT id, unnest(crew_list) AS credit FROM warehouse_movies)
    WHERE id IS NOT NULL AND credit.job = 'Director'
),
totals AS (SELECT director, count(*) AS total FROM directed GROUP BY director)
SELECT director, actor, count(DISTINCT id) AS movies, movies / total AS director_share
FROM directed JOIN warehouse_cast USING (id) JOIN totals USING (director)
WHERE director <> actor GROUP BY director, actor, total HAVING movies > 1
"""

CHART_RANK_MOVES = f"""
WITH {USED_ENTRIES},
firsts AS (
    SELECT * FROM used_entries WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_id, run_date, id ORDER BY page, slot) = 1
),
charts AS (
    SELECT feed_id, run_date, id,
           row_number() OVER (PARTITION BY feed_id, run_date ORDER BY page, slot)::INT AS chart_rank
    FROM firsts
)
SELECT today.*, earlier.chart_rank AS previous_rank, earlier.chart_rank - today.chart_rank AS climb
FROM charts AS today LEFT JOIN charts AS earlier
  ON today.feed_id = earlier.feed_id AND today.id = earlier.id AND today.run_date = earlier.run_date + 1
"""

TRENDING_STREAKS = f"""
WITH {LISTINGS}
SELECT feed_id, id, min(run_date) AS first_day, max(run_date) AS last_day,
       count(DISTINCT run_date)::INT AS day_count, min(page) AS best_page
FROM (
    SELECT *, run_date - dense_rank() OVER (PARTITION BY feed_id, id ORDER BY run_date)::INT AS stretch
    FROM listings
)
GROUP BY feed_id, id, stretch
"""

MOVIE_POPULARITY_TRENDS = f"""
WITH {LISTINGS}
SELECT id, count(*) AS days_listed, arg_min(score, run_date) AS first_popularity,
       arg_max(score, run_date) AS last_popularity, regr_slope(score, run_date - DATE '1970-01-01') AS daily_trend
FROM (SELECT id, run_date, max(popularity) AS score FROM listings WHERE isfinite(popularity) GROUP BY ALL)
GROUP BY id HAVING days_listed > 1
"""

MOVIE_ATTRIBUTE_HISTORY = f"""
WITH {LISTINGS},
days AS (
    SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY id, run_date ORDER BY fetch_id DESC, slot) = 1
),
starts AS (
    SELECT * FROM days WINDOW movie AS (PARTITION BY id ORDER BY run_date)
    QUALIFY row_number() OVER movie = 1 OR title IS DISTINCT FROM lag(title) OVER movie
         OR release_date IS DISTINCT FROM lag(release_date) OVER movie
)
SELECT id, (row_number() OVER movie)::INT AS version_no, title, release_date AS release_date_text,
       run_date AS valid_from, lead(run_date) OVER movie AS valid_to
FROM starts WINDOW movie AS (PARTITION BY id ORDER BY run_date)
"""

CAST_CHANGES = """
WITH responses AS (
    SELECT DISTINCT movie_id, fetch_id, fetched_at, cast_list,
           dense_rank() OVER (PARTITION BY movie_id ORDER BY fetch_id) AS turn
    FROM credit_responses WHERE id IS NOT NULL
),
present AS (
    SELECT movie_id, turn, credit.original_name AS actor
    FROM (SELECT *, unnest(cast_list) AS credit FROM responses) WHERE credit.original_name IS NOT NULL
),
earlier AS (SELECT movie_id, turn + 1 AS turn, actor FROM present),
changes AS (
    SELECT *, 'added' AS change FROM (FROM present EXCEPT FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM present)
)
SELECT movie_id, fetch_id, actor, change, fetched_at
FROM changes JOIN responses USING (movie_id, turn) WHERE turn > 1
"""
