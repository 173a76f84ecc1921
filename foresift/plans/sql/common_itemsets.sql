-- The sets of goods in at least 2% of the baskets, each grown by goods above its last one.
WITH RECURSIVE holders AS (
    SELECT good, list(DISTINCT basket_id) AS ids, (SELECT count(item_ids) FROM baskets) AS total
    FROM (SELECT basket_id, unnest(item_ids) AS good FROM baskets)
    WHERE good IS NOT NULL
    GROUP BY good
), goods AS (
    SELECT * FROM holders WHERE 50 * len(ids) >= total
), sets AS (
    SELECT [good] AS itemset, ids, total FROM goods
    UNION ALL
    SELECT list_append(itemset, good), list_intersect(sets.ids, goods.ids) AS shared, sets.total
    FROM sets JOIN goods ON good > itemset[-1]
    WHERE 50 * len(shared) >= sets.total
)
SELECT itemset, len(itemset)::INT AS n_goods, len(ids) AS n_baskets, len(ids) / total AS support
FROM sets
