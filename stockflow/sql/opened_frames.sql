-- Each distinct message with the status and header of its frame.
WITH decoded AS (
    SELECT DISTINCT topic, msg_offset, value_b64,
           hex(from_base64(CASE WHEN length(value_b64) % 4 = 0
                                 AND regexp_full_match(value_b64, '[A-Za-z0-9+/]*={0,2}')
                                THEN value_b64 END)) AS digits
    FROM topic_records
), sized AS (
    SELECT *, (length(digits) // 2)::INTEGER AS total_bytes,
           CASE WHEN length(digits) >= 10 THEN digits END AS framed
    FROM decoded
)
SELECT topic, msg_offset,
       CASE WHEN value_b64 IS NULL THEN 'null_value'
            WHEN digits IS NULL THEN 'bad_base64'
            WHEN framed IS NULL THEN 'too_short'
            WHEN framed[1:2] <> '00' THEN 'bad_magic'
            ELSE 'ok' END AS status,
       total_bytes, ('0x' || framed[1:2])::INTEGER AS magic,
       ('0x' || framed[3:10])::BIGINT AS schema_id,
       CASE WHEN framed IS NOT NULL THEN total_bytes - 5 END AS payload_bytes
FROM sized
