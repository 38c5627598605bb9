-- Each product once per version.
-- uses: version_steps
SELECT DISTINCT * FROM product_versions JOIN version_steps USING (version_no)
