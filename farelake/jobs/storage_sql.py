"""DuckDB reference queries for the storage jobs."""

_DATA_FILES = """(
    SELECT *, string_split(path, '/') AS names, regexp_replace(path, '/?[^/]*$', '') AS own_folder
    FROM storage_listing WHERE NOT is_dir AND ends_with(path, '.parquet')
)"""

LISTING_FOOTPRINT = f"""
SELECT folder, count(*) FILTER (folder = own_folder) AS own_files,
    sum(if(folder = own_folder, size_bytes, 0))::BIGINT AS own_bytes,
    count(*) AS total_files, sum(size_bytes)::BIGINT AS total_bytes, total_bytes / 1073741824 AS total_gib
FROM (
    SELECT *,
        unnest(list_distinct([coalesce(array_to_string(names[:n], '/'), '') FOR n IN range(len(names))])) AS folder
    FROM {_DATA_FILES}
)
GROUP BY folder
"""

COMPACTION_CANDIDATES = f"""
SELECT own_folder AS folder, count(*) AS files, sum(size_bytes)::BIGINT AS bytes,
    greatest((bytes + 134217727) // 134217728, 1) AS target_files, max(modified_at) AS last_modified
FROM {_DATA_FILES} GROUP BY own_folder HAVING files > target_files
"""

PRUNING_SAVINGS = f"""
SELECT regexp_replace(own_folder, '/?[^/]*$', '') AS dataset, count(*) AS files, sum(size_bytes)::BIGINT AS bytes,
    count(*) FILTER (names[-2][10:] = '1') AS files_read,
    sum(if(names[-2][10:] = '1', size_bytes, 0))::BIGINT AS bytes_read,
    (bytes - bytes_read) / nullif(bytes, 0) AS saved_share
FROM {_DATA_FILES} WHERE starts_with(translate(names[-2], 'VENDORI', 'vendori'), 'vendorid=')
GROUP BY dataset
"""
