"""Reference DuckDB SQL queries over the edge table for the exact graph analyses."""

from reelmill.sql_fragments import COSTARS_CTE

ACTOR_DEGREES = f"""
WITH {COSTARS_CTE}
SELECT actor, count(*) AS titles, (SELECT count(*) FROM costars WHERE actor = edges.actor) AS costars,
       rank() OVER (ORDER BY count(*) DESC) AS title_rank
FROM edges GROUP BY actor
"""

COSTAR_PAIRS = """
SELECT one.actor AS actor_a, two.actor AS actor_b, count(DISTINCT title) AS shared_titles,
       min(title) AS first_title
FROM acted_in AS one JOIN acted_in AS two USING (title) WHERE one.actor < two.actor GROUP BY ALL
"""

COSTAR_CLUSTERING = f"""
WITH {COSTARS_CTE},
corners AS (
    SELECT one.actor, count(*) AS found
    FROM costars AS one JOIN costars AS two ON one.actor = two.actor AND one.other < two.other
    JOIN costars AS closing ON closing.actor = one.other AND closing.other = two.other GROUP BY one.actor
)
SELECT actor, count(other) AS costars, coalesce(found, 0) AS triangles,
       CASE WHEN count(other) < 2 THEN 0 ELSE 2 * triangles / (count(other) * (count(other) - 1))
       END AS coefficient
FROM (SELECT DISTINCT actor FROM edges) LEFT JOIN costars USING (actor) LEFT JOIN corners USING (actor)
GROUP BY actor, found
"""

COSTAR_SUGGESTIONS = f"""
WITH {COSTARS_CTE},
busiest AS (SELECT actor FROM edges GROUP BY actor ORDER BY count(*) DESC, actor LIMIT 10),
candidates AS (
    SELECT one.actor, two.other, count(*) AS common_costars
    FROM busiest JOIN costars AS one USING (actor) JOIN costars AS two ON two.actor = one.other
    WHERE two.other <> one.actor GROUP BY ALL
)
SELECT actor, row_number() OVER (PARTITION BY actor ORDER BY common_costars DESC, other)::INT AS place,
       other AS candidate, common_costars
FROM candidates ANTI JOIN costars USING (actor, other) QUALIFY place <= 20
"""

SIMILAR_TITLES_BY_CAST = """
WITH seats AS (SELECT *, count(*) OVER (PARTITION BY title) AS size FROM (SELECT DISTINCT * FROM acted_in))
SELECT one.title AS title_a, two.title AS title_b, count(*) AS shared_actors,
       count(*) / (one.size + two.size - count(*)) AS similarity
FROM seats AS one JOIN seats AS two USING (actor) WHERE one.title < two.title
GROUP BY one.title, two.title, one.size, two.size HAVING shared_actors >= 2 AND similarity >= 0.5
"""

GRAPH_COMPONENTS = f"""
WITH RECURSIVE {COSTARS_CTE},
actors(actor, component) USING KEY (actor) AS (
    SELECT DISTINCT actor, actor FROM edges
    UNION ALL
    SELECT other, min(sender.component)
    FROM actors AS sender JOIN costars USING (actor) JOIN recurring.actors AS held ON held.actor = other
    WHERE sender.component < held.component GROUP BY other
),
nodes AS (
    SELECT 'Actor' AS kind, actor AS name, component FROM actors
    UNION SELECT 'Movie', title, component FROM edges JOIN actors USING (actor)
)
SELECT *, count(*) FILTER (kind = 'Actor') OVER (PARTITION BY component) AS component_actors,
       count(*) FILTER (kind = 'Movie') OVER (PARTITION BY component) AS component_movies
FROM nodes
"""

ACTOR_SEPARATION = f"""
WITH RECURSIVE {COSTARS_CTE},
reached(actor, distance) USING KEY (actor) AS (
    (SELECT actor, 0 FROM edges GROUP BY actor ORDER BY count(*) DESC, actor LIMIT 1)
    UNION ALL
    SELECT DISTINCT other, distance + 1 FROM reached JOIN costars USING (actor)
    WHERE other NOT IN (SELECT actor FROM recurring.reached)
),
ways AS (
    SELECT far.actor, near.actor AS via_actor, one.title AS via_title
    FROM reached AS far JOIN edges AS one ON one.actor = far.actor JOIN edges AS two ON two.title = one.title
    JOIN reached AS near ON near.actor = two.actor AND near.distance = far.distance - 1
    QUALIFY row_number() OVER (PARTITION BY far.actor ORDER BY via_actor, via_title) = 1
)
SELECT actor, distance, via_actor, via_title
FROM (SELECT DISTINCT actor FROM edges) LEFT JOIN reached USING (actor) LEFT JOIN ways USING (actor)
"""

ACTOR_NEIGHBOURHOOD = """
WITH centre AS (SELECT actor FROM acted_in GROUP BY actor ORDER BY count(DISTINCT title) DESC, actor LIMIT 1)
SELECT DISTINCT actor, title, CASE WHEN actor IN (FROM centre) THEN 1 ELSE 2 END AS hop
FROM acted_in WHERE title IN (SELECT title FROM acted_in JOIN centre USING (actor))
"""

_SCORES = "".join(f""",
scores_{step + 1} AS (
    SELECT to_kind AS kind, to_name AS name, 0.15 + 0.85 * sum(score / degree) AS score
    FROM arcs JOIN scores_{step} USING (kind, name) GROUP BY 1, 2
)""" for step in range(20))

GRAPH_PAGERANK = f"""
WITH arcs AS (
    SELECT *, count(*) OVER (PARTITION BY kind, name) AS degree
    FROM (
        SELECT 'Actor' AS kind, actor AS name, 'Movie' AS to_kind, title AS to_name FROM acted_in
        UNION SELECT 'Movie', title, 'Actor', actor FROM acted_in
    )
),
scores_0 AS (SELECT DISTINCT kind, name, 1::DOUBLE AS score FROM arcs){_SCORES}
SELECT * FROM scores_20
"""

_LABELS = "".join(
    f""",
labels_{step + 1} AS (
    SELECT {receiver}, label FROM edges JOIN labels_{step} USING ({sender}) GROUP BY {receiver}, label
    QUALIFY row_number() OVER (PARTITION BY {receiver} ORDER BY count(*) DESC, label) = 1
)"""
    for step, (sender, receiver) in enumerate(
        [("actor", "title"), ("title", "actor")] * 10
    )
)

ACTOR_COMMUNITIES = f"""
WITH edges AS (SELECT DISTINCT actor, title FROM acted_in),
labels_0 AS (SELECT DISTINCT actor, actor AS label FROM edges){_LABELS}
SELECT actor, label AS community, count(*) OVER (PARTITION BY label) AS community_size FROM labels_20
"""
