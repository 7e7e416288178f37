"""DuckDB SQL reference implementations of selected corpus queries, used to verify them in tests."""

ARCHIVED_PAGES = r"""
WITH payloads AS (
    SELECT page_id, coalesce(nullif(url, ''), 'about:blank') AS url,
           strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), compared AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS last_id,
           payload_bytes >= 1000 AND page_id IS DISTINCT FROM last_id AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, last_id, NULL) AS refers_to,
       'GET /' || regexp_extract(url, '^(?:[^:/?#]+://[^/?#]*)?/?([^#]*)', 1) || ' HTTP/1.1'
           AS request_line
FROM compared
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 3], ' ')
        FOR i IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)]) AS shingles
    FROM split
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON other = source
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""

HOST_QUALITY = r"""
WITH split AS (
    SELECT row_number() OVER () AS serial, doc_id, lower(coalesce(source, '')) AS host,
           coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT serial, unnest(range(1, len(words) - 1)) AS start,
           unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS three
    FROM split
), repeats AS (
    SELECT serial, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY serial, three) > 1), range(3) t(step)
    GROUP BY serial
), counted AS (
    SELECT doc_id, host, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM split LEFT JOIN repeats USING (serial)
), tested AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR n_symbols > 3e-1 * n_words OR n_dup_lines > 5e-1 * n_lines
               OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words AS failed
    FROM counted
), hosts AS (
    SELECT host, count(*) AS n, count_if(failed) AS failures FROM tested WHERE host <> '' GROUP BY 1
), prior AS (
    SELECT avg(failures / n) AS mean, avg(1 / n) AS chance,
           (var_samp(failures / n) / nullif(mean * (1 - mean), 0) - chance) / nullif(1 - chance, 0)
               AS correlation,
           if(correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS strength
    FROM hosts
), verdicts AS (
    SELECT host, (failures + mean * strength) / (n + strength) AS rate,
           rate > 5e-1 AND rate - 2 * sqrt(rate * (1 - rate) / (n + strength + 1)) > mean AS blocked
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT failed AND blocked IS NOT TRUE AS kept, host, rate AS host_rate,
       blocked IS TRUE AS host_blocked
FROM tested LEFT JOIN verdicts USING (host)
"""
