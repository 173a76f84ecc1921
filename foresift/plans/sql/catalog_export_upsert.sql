SELECT *
FROM catalog_products
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY exported_at DESC, supplier_id DESC, name DESC, category DESC, description DESC,
        features DESC, medium_image DESC
) = 1
