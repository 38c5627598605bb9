-- uses: storefront_chains
SELECT DISTINCT storefront, manufacturer_id, mpn FROM storefront_chains
