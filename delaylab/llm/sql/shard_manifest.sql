WITH texts AS (
  SELECT doc_id, hex(coalesce(text, '')) AS digits, (strlen(coalesce(text, '')) + 8)::BIGINT AS size FROM documents
), crc_table AS (
  -- The byte table of CRC-32, from its reflected polynomial 0xEDB88320.
  SELECT list(list_reduce(range(8), lambda c, _: xor(c >> 1, (c & 1) * 3988292384), n) ORDER BY n) AS entries
  FROM range(256) bytes(n)
), placed AS (
  SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 24 // (2 * sum(size) OVER ()))::INTEGER AS shard FROM texts
)
SELECT doc_id, size,
  xor(4294967295, list_reduce(
    [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(digits, '..')],
    lambda crc, byte: xor(crc >> 8, entries[1 + (xor(crc, byte) & 255)]),
    4294967295)) AS text_crc32,
  'bytes' AS law, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot, NULL::INTEGER AS grown_shard
FROM placed, crc_table
