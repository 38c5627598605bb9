SELECT id, min(version_no) OVER (PARTITION BY id) AS first_version, version_no AS last_version,
    version_no < max(version_no) OVER () AS is_deleted, * EXCLUDE (id, version_no)
FROM (SELECT DISTINCT * FROM product_versions)
QUALIFY version_no = max(version_no) OVER (PARTITION BY id)
