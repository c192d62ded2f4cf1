"""DuckDB reference SQL for the mirror and object store queries."""

_DUMPS_CTE = r"""
links AS (
    SELECT DISTINCT fetch_id, fetched_at, url,
        unnest(regexp_extract_all(html, 'href="(music-dump-\d+-\d+-\d+-incremental)/"', 1)) AS folder
    FROM mirror_pages
),
published AS (
    SELECT *, 'music-listens-dump-' || folder[12:] || '.tar.zst' AS file_name,
        count(*) OVER (PARTITION BY folder) AS n_pages
    FROM links QUALIFY row_number() OVER (PARTITION BY folder ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
kept AS (
    SELECT object_key[26:] AS file_name FROM store_objects WHERE starts_with(object_key, 'raw/listens/incrementals/')
)"""

NEW_DUMPS = f"""
WITH {_DUMPS_CTE}
SELECT file_name, concat_ws('/', rtrim(url, '/'), folder, file_name) AS url,
    row_number() OVER (ORDER BY file_name) AS fetch_order
FROM published WHERE file_name > (SELECT coalesce(max(file_name), '') FROM kept)
"""

MISSING_DUMPS = f"""
WITH {_DUMPS_CTE}
SELECT file_name, n_pages, file_name < (SELECT coalesce(max(file_name), '') FROM kept) AS is_gap
FROM published ANTI JOIN kept USING (file_name)
"""

LATEST_FULL_DUMPS = r"""
WITH found AS (
    SELECT *, list_max(regexp_extract_all(html, 'music-listens-dump-\d+-\d+-full\.tar\.zst')) AS marked,
        list_max(regexp_extract_all(html, 'music-listens-dump-\d+-\d+\.tar\.zst')) AS unmarked
    FROM mirror_pages
)
SELECT fetch_id, url, coalesce(marked, unmarked) AS latest_dump,
    marked IS NULL AND unmarked IS NOT NULL AS used_fallback
FROM found
"""

STORE_INVENTORY = """
SELECT prefix, count(object_key) AS n_objects, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
    ((total_bytes + 5000000) // 10000000) / 100 AS size_gb
FROM (VALUES ('raw/metadata/'), ('raw/listens/incrementals/'), ('processed/'), ('models/')) areas(prefix)
LEFT JOIN store_objects ON starts_with(object_key, prefix) GROUP BY prefix
"""

CHECKSUM_STATUSES = r"""
WITH archives AS (
    SELECT a.object_key, sha256(a.object_bytes) AS actual_sha256, decode(m.object_bytes) AS manifest,
        string_split(a.object_key, '/')[-1] AS file_name
    FROM store_objects a
    LEFT JOIN store_objects m ON m.object_key = regexp_replace(a.object_key, '[^/]+$', 'SHA256SUMS')
    WHERE starts_with(a.object_key, 'raw/metadata/') AND ends_with(a.object_key, '.tar.xz')
)
SELECT object_key,
    regexp_extract([l FOR l IN string_split(manifest, chr(10)) IF contains(l, file_name)][1], '\S+') AS expected_sha256,
    actual_sha256,
    CASE WHEN manifest IS NULL THEN 'unchecked' WHEN expected_sha256 IS NULL THEN 'unlisted'
        WHEN expected_sha256 = actual_sha256 THEN 'valid' ELSE 'invalid' END AS status
FROM archives
"""
