"""Pieces of DuckDB SQL shared by the packages' `sql` modules.

Those modules state in plain, single-machine SQL what each query returns. The tests compare the two.
"""

KEPT_PAGES = """
kept_pages AS (
    SELECT * FROM feed_pages
    QUALIFY row_number() OVER (PARTITION BY feed_id, run_date, page ORDER BY fetch_id DESC) = 1
)"""

USED_ENTRIES = f"""{KEPT_PAGES},
used_pages AS (
    SELECT * FROM kept_pages AS kept
    WHERE page BETWEEN 1 AND 24 AND NOT EXISTS (
        SELECT 1 FROM kept_pages
        WHERE feed_id = kept.feed_id AND run_date = kept.run_date AND page <= kept.page AND success IS FALSE
    )
),
used_entries AS (
    SELECT feed_id, run_date, page, slot, entry.*
    FROM (SELECT *, unnest(results) AS entry, generate_subscripts(results, 1)::INT AS slot FROM used_pages)
    WHERE entry IS NOT NULL
)"""

NEW_MOVIES = f"""{USED_ENTRIES},
unseen_entries AS (
    SELECT * FROM used_entries AS listed
    WHERE NOT EXISTS (SELECT 1 FROM stored_movies WHERE id IS NOT DISTINCT FROM listed.id)
),
new_movies AS (
    SELECT * FROM unseen_entries
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date, feed_id, page, slot) = 1
)"""

LISTINGS = """
listings AS (
    SELECT fetch_id, fetched_at, feed_id, run_date, page, slot, entry.*
    FROM (SELECT *, unnest(results) AS entry, generate_subscripts(results, 1) AS slot FROM feed_pages)
    WHERE success IS NOT FALSE AND entry.id IS NOT NULL
)"""

LATEST_CREDITS_CTE = """
newest_credits AS (
    SELECT * EXCLUDE (id) FROM credit_responses WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetch_id DESC) = 1
)"""

WAREHOUSE_CAST_CTE = """
warehouse_cast AS (
    SELECT * EXCLUDE (credit), credit.original_name AS actor
    FROM (SELECT *, unnest(cast_list) AS credit, generate_subscripts(cast_list, 1) AS slot FROM warehouse_movies)
)"""

# A key given twice counts by its last value. DuckDB finds the first, so each object's members are reversed.
EXPORT_DOCUMENTS_CTE = """
export_objects AS (
    SELECT line_id, CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*[{]') THEN body END AS text
    FROM export_lines
),
export_documents AS (
    SELECT line_id, CASE WHEN text IS NULL THEN 'rejected' ELSE 'loaded' END AS status,
           (SELECT '{' || string_agg(to_json(key) || ':' || coalesce(value, 'null'), ',' ORDER BY id DESC) || '}'
            FROM json_each(text)) AS doc
    FROM export_objects
)"""

COSTARS_CTE = """
edges AS (SELECT DISTINCT actor, title FROM acted_in),
costars AS (
    SELECT DISTINCT one.actor, two.actor AS other
    FROM edges AS one JOIN edges AS two ON one.title = two.title AND one.actor <> two.actor
)"""

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    DATE_PATTERN + "T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{3})?Z"
)


def parse_date_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '{DATE_PATTERN}') AND {text} >= '0001'
                    THEN try_cast({text} AS TIMESTAMP) END"""


def parse_epoch_millis_sql(text: str) -> str:
    return f"""epoch_ms(CASE WHEN regexp_full_match({text}, '-?[0-9]+')
                              AND try_cast({text} AS BIGINT) >= epoch_ms(TIMESTAMP '0001-01-01')
                              AND try_cast({text} AS BIGINT) < epoch_ms(TIMESTAMP '10000-01-01')
                             THEN try_cast({text} AS BIGINT) END)"""


def parse_timestamp_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') AND {text} >= '0001'
                    THEN try_cast({text} AS TIMESTAMP) ELSE {parse_epoch_millis_sql(text)} END"""


def json_integer(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') LIKE '%BIGINT' THEN try_cast(doc ->> '$.{key}' AS BIGINT) END"


def json_text(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN doc ->> '$.{key}' END"


def json_length(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') = 'ARRAY' THEN json_array_length(doc, '$.{key}')::INT END"


def json_date(key: str) -> str:
    plain, wrapped, long = (
        f"(doc ->> '/{key}{rest}')" for rest in ("", "/$date", "/$date/$numberLong")
    )
    return f"coalesce({parse_date_sql(plain)}, {parse_timestamp_sql(wrapped)}, {parse_epoch_millis_sql(long)})"


def normalize_text_sql(text: str) -> str:
    return f"trim(regexp_replace(lower(nfc_normalize({text})), '[ \\t\\r\\n]+', ' ', 'g'), ' ')"
