WITH texts AS (
    SELECT doc_id, false AS is_target, text FROM documents
    UNION ALL SELECT NULL, true, text FROM benchmark
),
words AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts
),
-- DuckDB has no CRC-32, so it is worked out bit by bit; 3988292384 is its reflected polynomial.
buckets AS (
    SELECT word, xor(4294967295, list_reduce(
               [(('0x' || substr(digits, 2 * (place // 8) + 1, 2))::BIGINT >> (place % 8)) & 1
                FOR place IN range(4 * length(digits))],
               lambda crc, digit: xor(crc >> 1, 3988292384 * xor(crc & 1, digit)),
               4294967295)) % 10000 AS bucket
    FROM (SELECT DISTINCT word, hex(word) AS digits FROM words)
),
features AS (FROM words JOIN buckets USING (word)),
counts AS (
    SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t
    FROM features
    GROUP BY bucket
),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000)
                                   / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
),
scores AS (
    SELECT doc_id, count(gain) AS n_features,
           coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
           weight + floor(-1000 * ln(-ln(
               (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT + 0.5::DOUBLE) / 4294967296
           )))::BIGINT AS score
    FROM documents LEFT JOIN (FROM features JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scores
    WHERE n_features >= 20
    QUALIFY rank <= 10 * count(*) OVER () // 100
)
FROM scores LEFT JOIN drawn USING (doc_id)
