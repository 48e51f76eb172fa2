"""DuckDB SQL reference implementations of some corpus queries, used by the tests to compute expected results."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(range(32), lambda i:
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[5 * i + 1:5 * i + 5])::INT]), '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM payloads
"""

QUALITY_VERDICTS = r"""
WITH parsed AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM parsed
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS gram
    FROM placed
), twice AS (
    SELECT doc_id, place FROM windows WHERE len(gram) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT inside) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS inside FROM twice) GROUP BY doc_id
), checked AS (
    SELECT doc_id, source, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           concat_ws(',',
               if(n_words < 20, 'too_short', NULL),
               if(100 * n_repeat_words > 30 * n_words, 'repeated_passages', NULL),
               if(10 * n_symbols > n_words, 'symbols', NULL),
               if(2 * len(list_filter(words, lambda word: regexp_matches(word, '\p{Lu}{2}'))) > n_words,
                  'shouting', NULL),
               if(2 * n_dup_lines > len(lines), 'repeated_lines', NULL),
               if(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 'word_length', NULL)) AS failed_rules
    FROM parsed LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT source, count(*) AS documents, count(*) FILTER (failed_rules != '') AS failures
    FROM checked WHERE source IS NOT NULL GROUP BY source
), moments AS (
    SELECT *, avg(failures / documents) OVER () AS mean, var_pop(failures / documents) OVER () AS variance,
           avg(1 / documents) OVER () AS noise
    FROM hosts
), verdicts AS (
    SELECT source,
           if(variance = 0 OR noise = 1, 0, (variance / (mean * (1 - mean)) - noise) / (1 - noise)) AS correlation,
           if(correlation > 0, least(greatest(1 / correlation - 1, 5), 1000), 1000) AS strength,
           (failures + mean * strength) / (documents + strength) AS rate, 1 - rate < 0.5 * (1 - mean) AS rejected
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       failed_rules = '' AND rejected IS NOT TRUE AS kept, failed_rules, rate AS host_failure_rate,
       rejected IS TRUE AS host_rejected
FROM checked LEFT JOIN verdicts USING (source)
"""

_FOLDED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAPS = f"""
WITH items AS (
    SELECT item_id, {_FOLDED_WORDS} AS words FROM benchmark
), windows AS (
    SELECT item_id, unnest(list_transform(range(greatest(len(words) - 9, 1)), lambda i: words[i + 1:i + 10])) AS gram
    FROM items WHERE len(words) > 0
), parsed AS (
    SELECT doc_id, {_FOLDED_WORDS} AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM parsed
), ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next
    FROM placed
), probes AS (
    SELECT doc_id, place, next[:unnest((SELECT list(DISTINCT len(gram)) FROM windows))] AS gram FROM ahead
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(gram))) AS inside FROM probes JOIN windows USING (gram)
), totals AS (
    SELECT doc_id, count(DISTINCT inside) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM parsed LEFT JOIN totals USING (doc_id)
"""
