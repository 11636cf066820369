"""Reference DuckDB SQL for the model-free parts of the corpus queries. Tests compare their results against it."""

URL_RULE_VERDICTS = """
WITH rules(verdict, host, path) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
urls AS (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, r.verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

CONVERSATION_DIGESTS = """
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS lines,
        string_agg(CASE role WHEN 'assistant' THEN text ELSE '' END, '' ORDER BY turn, role, text) AS trained
    FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(lines) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256
FROM joined
"""

# Water-filling: sources reach their cap in order of size / weight. The level (words per unit weight) is the
# maximum over all possible numbers of capped sources.
MIX_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT (1.5::DOUBLE * sum(source_size) OVER () - 2 * (sum(source_size) OVER filling - source_size))
        / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING))
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
