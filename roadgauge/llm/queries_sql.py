"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

from roadgauge.llm.quality import (
    URL_PATTERN,
    MENU_SEPARATOR_PATTERN,
    NON_LETTER_PATTERN,
    SENTENCE_END_PATTERN,
    SYMBOL_PATTERN,
    SYMBOL_RUN_PATTERN,
    WORD_PATTERN,
    QualityRules,
)
from roadgauge.llm.queries import URL_RULES

QUALITY_VERDICTS = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words
    FROM documents),
places AS (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS run
    FROM places WINDOW text AS (PARTITION BY id ORDER BY place)),
twins AS (
    SELECT id, place FROM runs WHERE run IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY id, run) > 1),
repeats AS (
    SELECT id, count(DISTINCT covered) AS repeated
    FROM (SELECT id, unnest([place, place + 1, place + 2]) AS covered FROM twins) GROUP BY id),
lines AS (
    SELECT id, line, count(*) AS times, len(regexp_extract_all(line, '{WORD_PATTERN}')) AS size
    FROM (SELECT id, unnest(string_split(body, chr(10))) AS line FROM texts) GROUP BY id, line),
judged AS (
    SELECT *,
           len(regexp_extract_all(line, '{MENU_SEPARATOR_PATTERN}|{URL_PATTERN}')) >= greatest(size / 4, 2)
           OR regexp_matches(line, '{QualityRules().menu_entry()}')
           OR size <= 30 AND regexp_matches(line, '{QualityRules().notice()}')
           OR 4 * length(regexp_replace(line, '{NON_LETTER_PATTERN}', '', 'g')) < length(line)
           OR NOT regexp_matches(line, $end${SENTENCE_END_PATTERN}$end$)
           OR len(regexp_extract_all(line, '{SYMBOL_RUN_PATTERN}')) >= greatest(size / 5, 2) AS failed
    FROM lines WHERE size > 0),
cleaned AS (
    SELECT id, sum(times - 1) AS copies, count_if(failed) AS failures,
           1 - sum(if(failed, 0, length(line))) / sum(times * length(line)) AS lost
    FROM judged GROUP BY id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '{SYMBOL_PATTERN}')) AS n_symbols,
       coalesce(copies, 0)::BIGINT AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND coalesce(lost, 0) <= 0.5 AS kept,
       coalesce(lost, 0) AS lost_share, coalesce(failures, 0)::BIGINT AS n_failed_lines
FROM texts LEFT JOIN repeats USING (id) LEFT JOIN cleaned USING (id)
"""

URL_VERDICTS = f"""
WITH rules (rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
addresses AS (
    SELECT row_number() OVER () AS id, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

_ASSIGNMENT = """
members_{step} AS (
    SELECT vec_id, cluster, sum((value - centre) * (value - centre))::BIGINT AS distance
    FROM components JOIN centroids_{step} USING (place) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1),"""
_MOVE = """
centroids_{following} AS (
    SELECT cluster, place,
           coalesce((total - (total % size + size) % size) // size, centre) AS centre
    FROM centroids_{step} LEFT JOIN (
        SELECT cluster, place, sum(value) AS total, count(*) AS size
        FROM members_{step} JOIN components USING (vec_id) GROUP BY cluster, place
    ) USING (cluster, place)),"""

EMBEDDING_CLUSTERS = f"""
WITH usable AS (
    SELECT vec_id, embedding FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place,
           floor(64 * unnest(embedding)::DOUBLE)::HUGEINT AS value
    FROM usable),
seeds AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INTEGER AS cluster
    FROM usable QUALIFY cluster < 16),
centroids_0 AS (SELECT cluster, place, value AS centre FROM seeds JOIN components USING (vec_id)),
{"".join((_ASSIGNMENT + _MOVE).format(step=step, following=step + 1) for step in range(3))}
{_ASSIGNMENT.format(step=3)}
digests AS (
    SELECT cluster, sha256(string_agg(centre::VARCHAR, ',' ORDER BY place)) AS centroid_sha256
    FROM centroids_3 GROUP BY cluster)
SELECT vec_id, cluster, distance,
       sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia, centroid_sha256
FROM members_3 JOIN digests USING (cluster)
"""
