-- The rows of the highest stored product version.
SELECT * FROM product_versions WHERE version_no = (SELECT max(version_no) FROM product_versions)
