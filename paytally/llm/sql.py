"""DuckDB reference SQL for some corpus queries. Input tables must be registered as views."""

URL_VERDICTS = """
    WITH rules(domain, prefix, verdict) AS (
        VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
               ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
    ), urls AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls
    LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

WARC_ROUND_TRIP = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
               min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
        FROM pages
    )
    SELECT page_id, payload_bytes,
           array_to_string(
               ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, place, 5))::INTEGER]
                FOR place IN range(1, 160, 5)], '') AS payload_digest,
           if(page_id = first_id, 'response', 'revisit') AS record_type,
           nullif(first_id, page_id) AS refers_to,
           if(page_id = first_id, greatest(payload_bytes - 1, 0) // 65536, 0) + 1 AS n_chunks,
           true AS intact
    FROM payloads
"""

BENCHMARK_LEAKS = r"""
    WITH texts AS (
        SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL SELECT false, doc_id, text FROM documents
    ), terms AS (
        SELECT is_item, id, unnest(found) AS term, generate_subscripts(found, 1) AS place
        FROM (SELECT *, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS found FROM texts)
    ), shingles AS (
        SELECT DISTINCT is_item, id, string_agg(term, ' ') OVER five AS shingle
        FROM terms
        WINDOW five AS (PARTITION BY is_item, id ORDER BY place ROWS 4 PRECEDING)
        QUALIFY place >= 5
    ), items AS (
        SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
    )
    SELECT shingles.id AS doc_id, items.id AS item_id, count(*) AS shared_shingles,
           size AS item_shingles, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item
    GROUP BY shingles.id, items.id, size
    HAVING 5 * count(*) >= 4 * size
"""
