"""Straightforward DuckDB reference implementations of the corpus queries expressible in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest_id
    FROM pages),
records AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 AND page_id IS DISTINCT FROM largest_id
                   THEN largest_id END AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, 'ok' AS status
FROM records
"""

URL_VERDICTS = """
WITH places AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/'),
           ('block', 'adult-*', ''), ('block', 'casino.*', ''), ('block', 'casino-*', ''),
           ('block', '*-casino.*', ''), ('block', '*-pills.*', ''), ('block', '*.xxx', ''),
           ('block', '*', '*/wp-admin/'), ('block', '*', '*/wp-login.php'),
           ('block', '*', '*/checkout/')),
winners AS (
    SELECT host, path, verdict, rule_host || rule_path AS name, contains(name, '*') AS is_pattern
    FROM places JOIN rules
      ON '.' || host LIKE '%.' || replace(rule_host, '*', '%')
     AND path LIKE replace(rule_path, '*', '%') || '%'
    QUALIFY row_number() OVER (
        PARTITION BY host, path ORDER BY is_pattern, length(name) DESC, name DESC) = 1)
SELECT page_id, host, path, CASE WHEN NOT is_pattern THEN name END AS rule,
       coalesce(verdict, 'allow') AS verdict, CASE WHEN is_pattern THEN name END AS pattern
FROM places LEFT JOIN winners USING (host, path)
"""

REPEATED_PASSAGES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS MATERIALIZED (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER ahead) AS phrase, count(*) OVER ahead = 50 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (
    SELECT *, (is_whole AND doc_id > min(doc_id) OVER (PARTITION BY phrase)) IS TRUE AS is_repeat
    FROM windows),
kept AS (
    SELECT row_no, place, word FROM judged
    QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING)),
joined AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN joined USING (row_no)
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, string_split(text, chr(10)) AS lines,
           count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents),
lines AS (
    SELECT row_no, source, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM texts),
bare AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines),
firsts AS (
    SELECT row_no, content, min(place) AS place
    FROM bare WHERE content <> '' GROUP BY row_no, content),
bodies AS (
    SELECT row_no, md5(string_agg(content, chr(10) ORDER BY place)) AS body
    FROM firsts GROUP BY row_no),
counted AS (
    SELECT *, count(DISTINCT row_no) OVER (PARTITION BY source, content) AS pages,
           count(DISTINCT body) OVER (PARTITION BY source, content) AS n_bodies
    FROM bare LEFT JOIN bodies USING (row_no)),
joined AS (
    SELECT row_no, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY place) AS kept
    FROM counted
    WHERE content = '' OR (n_bodies < 2 AND pages < 5) OR pages / site_pages <= 0.02
    GROUP BY row_no)
SELECT doc_id, source, coalesce(len(lines), 0) AS n_lines,
       n_lines - coalesce(n_kept, 0) AS n_dropped_lines,
       CASE WHEN lines IS NOT NULL THEN coalesce(kept, '') END AS text
FROM texts LEFT JOIN joined USING (row_no)
"""
