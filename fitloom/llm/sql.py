"""DuckDB queries for the corpus reports that can be expressed entirely in SQL."""

ARCHIVE_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), firsts AS (
    SELECT *, if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), page_id) AS first_id
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(first_id = page_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM firsts
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, 1))]
    ) AS shingle
    FROM split
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

IMPORTANCE_SAMPLE = r"""
WITH texts AS (
    SELECT doc_id, text, false AS is_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark
), split AS (
    SELECT doc_id, is_target, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), features AS (
    SELECT doc_id, is_target, unnest(words || [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)])
        AS feature
    FROM split
), bits AS (
    SELECT feature, encode(feature)::BIT AS bits FROM features GROUP BY feature
), buckets AS (
    -- CRC-32, a bit at a time, from the lowest bit of each byte.
    SELECT feature, xor(list_reduce(
        [get_bit(bits, xor(i, 7)::INTEGER)::BIGINT FOR i IN range(bit_length(bits))],
        lambda crc, next: xor(crc >> 1, (xor(crc, next) & 1) * 3988292384), 4294967295
    ), 4294967295) % 10000 AS bucket
    FROM bits
), hashed AS (
    SELECT doc_id, is_target, bucket FROM features JOIN buckets USING (feature)
), counts AS (
    SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t FROM hashed GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), weights AS (
    SELECT doc_id, count(*) AS n_features, floor(sum(gain) / count(*))::BIGINT AS weight
    FROM hashed JOIN gains USING (bucket)
    WHERE NOT is_target
    GROUP BY doc_id
), scores AS (
    SELECT doc_id, len(words) >= 20 AS is_candidate, coalesce(n_features, 0) AS n_features,
        coalesce(weight, 0) AS weight,
        coalesce(weight, 0)
            + floor(-1000 * ln(-ln((('0x' || sha256('7:' || doc_id)[:8])::BIGINT + 0.5) / 4294967296)))::BIGINT AS score
    FROM split LEFT JOIN weights USING (doc_id)
    WHERE NOT is_target
), places AS (
    SELECT *, row_number() OVER (PARTITION BY is_candidate ORDER BY score DESC, doc_id) AS place FROM scores
)
SELECT doc_id, n_features, weight, score,
    if(is_candidate AND place <= 25 * count_if(is_candidate) OVER () // 100, place, NULL) AS rank
FROM places
"""
