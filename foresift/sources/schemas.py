"""DDL schemas of the input tables."""

SCHEMAS = {
    "campaigns": """
        project_id string, split string, name string, description string, goal double,
        keywords string, disable_communication string, country string, currency string,
        deadline bigint, state_changed_at bigint, created_at bigint, launched_at bigint,
        final_status int""",
    "credit_applications": """
        ids string, split string, defaulted string, score_1 string, score_2 string, sign string,
        real_state string, gender string, facebook_profile string, channel string,
        last_payment string, end_last_loan string, score_5 double, risk_rate double,
        amount_borrowed double, borrowed_in_months double, credit_limit double, income double,
        ok_since double, n_bankruptcies double, n_defaulted_loans double""",
    "catalog_products": """
        product_id string, supplier_id string, name string, category string, description string,
        features string, medium_image string, exported_at timestamp_ntz""",
    "news_articles": "article_id bigint, title string, body string, published string",
    "product_images": """
        image_id bigint, origin string, product_id string, height int, width int, n_channels int,
        pixels binary, fetched_at timestamp_ntz""",
    "source_files": "file_path string, folder string, arrived_at timestamp_ntz, file_bytes binary",
    "price_bars": """
        symbol string, bar_date date, open_price double, high_price double, low_price double,
        close_price double, volume double, received_at timestamp_ntz""",
    "fx_quotes": """
        quote_id bigint, symbol string, quoted_at timestamp_ntz, price double,
        received_at timestamp_ntz""",
    "baskets": "basket_id bigint, item_ids array<bigint>",
    "feature_vectors": "vector_id bigint, label double, indices array<int>, vals array<double>",
    "word_lists": "list_name string, entry string, score int",
    "country_regions": "country string, region_name string",
}
