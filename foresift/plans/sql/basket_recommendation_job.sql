SELECT
    basket_id,
    list_sort(list_distinct(list(consequent))) AS recommended,
    len(recommended)::INT AS n_recommended
FROM baskets
LEFT JOIN $association_rules
    ON list_has_all(item_ids, antecedent) AND NOT list_contains(item_ids, consequent)
GROUP BY basket_id
