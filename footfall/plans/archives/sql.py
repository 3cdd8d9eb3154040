"""DuckDB SQL equivalents of the archive queries, run against a snapshot's tables.

SQL has no XML parser, so these queries parse flat manifests with regular expressions and treat a
document as well-formed if it ends with its closing tag. Archives cannot be decompressed in SQL.
"""

ENTRIES = r"""
SELECT replace(replace(replace(regexp_extract(entry, '^<file[^>]* name="([^"]*)"', 1),
               '&lt;', '<'), '&gt;', '>'), '&amp;', '&') AS fname,
       try_cast(regexp_extract(entry, '<size>\s*([0-9]{1,18})\s*</size>', 1) AS BIGINT) AS fsize,
       nullif(lower(regexp_extract(entry, '<md5>\s*([^<]*?)\s*</md5>', 1)), '') AS md5
FROM (SELECT unnest(regexp_extract_all(xml_text, '(?s)<file[ >].*?</file>')) AS entry
      FROM manifests WHERE regexp_matches(xml_text, '</files>\s*$'))
WHERE regexp_matches(entry, '^<file[^>]* name="')
"""

MANIFEST_SCAN = f"SELECT fname, fsize FROM ({ENTRIES})"

ARCHIVE_FILTER = f"""
SELECT fname, max(fsize) AS fsize FROM ({ENTRIES}) WHERE contains(fname, 'bz2') GROUP BY fname
"""

ARCHIVE_SIZES = f"""
SELECT fname, split(fname, '/')[2] AS year, split(fname, '/')[-1] AS base_name,
       fsize / 1e6 AS size_mb,
       CASE WHEN size_mb < 3000 THEN 'small' WHEN size_mb >= 3000 THEN 'large' END AS size_class
FROM ({ARCHIVE_FILTER})
"""

ARCHIVE_CHUNK_PLAN = f"""
SELECT fname, (byte_offset // 5242880000 + 1)::INTEGER AS part_num,
       count(*) OVER (PARTITION BY fname)::INTEGER AS parts,
       byte_offset, least(5242880000, fsize - byte_offset) AS bytes
FROM (SELECT *, unnest(range(0, fsize, 5242880000)) AS byte_offset
      FROM ({ARCHIVE_FILTER}) WHERE fsize >= 3000000000)
"""

ARCHIVE_MIRROR_AUDIT = f"""
WITH listed AS (
    SELECT fname, max(fsize) AS listed_bytes, list(md5) AS digests, count(md5) AS digest_count
    FROM ({ENTRIES}) GROUP BY fname
)
SELECT fname, listed_bytes, octet_length(file_bytes) AS actual_bytes,
       CASE WHEN digests IS NULL THEN 'unlisted'
            WHEN file_bytes IS NULL THEN 'missing'
            WHEN listed_bytes != actual_bytes THEN 'size_mismatch'
            WHEN digest_count = 0 THEN 'unverified'
            WHEN list_contains(digests, md5(file_bytes)) THEN 'ok'
            ELSE 'digest_mismatch' END AS status
FROM listed FULL JOIN archive_files USING (fname) WHERE contains(fname, 'bz2')
"""

FILE_LISTING = """
SELECT fname AS path, split(fname, '/')[-1] AS name, octet_length(file_bytes) AS size
FROM archive_files WHERE size > 0
"""

TRANSFERS = f"""
SELECT fname, 'landing/' || split(fname, '/')[-1] AS dst_path,
       CASE WHEN count(*) OVER (PARTITION BY split(fname, '/')[-1]) > 1 THEN 'name_clash'
            WHEN file_bytes IS NULL THEN 'missing'
            WHEN fsize != octet_length(file_bytes) THEN 'size_mismatch'
            ELSE 'copied' END AS status,
       CASE WHEN status = 'copied' THEN file_bytes END AS content
FROM ({ARCHIVE_FILTER}) LEFT JOIN archive_files USING (fname)
"""

ARCHIVE_TRANSFER = f"""
SELECT fname, dst_path, status, octet_length(content) AS bytes, sha256(content) AS sha256
FROM ({TRANSFERS})
"""

ARCHIVE_TRANSFER_CHUNKED = f"""
WITH transfers AS ({TRANSFERS}),
offsets AS (
    SELECT fname, unnest(range(0, octet_length(content), 1024)) AS byte_offset FROM transfers
),
parts AS (
    SELECT *, content[byte_offset + 1:byte_offset + 1024] AS part
    FROM transfers LEFT JOIN offsets USING (fname)
)
SELECT fname, (byte_offset // 1024 + 1)::INTEGER AS part_num, byte_offset,
       octet_length(part) AS bytes, sha256(part) AS sha256, status
FROM parts
"""
