WITH sets AS (
    SELECT * FROM $common_itemsets
), cut AS (
    SELECT *, [good FOR good IN itemset IF good <> consequent] AS antecedent
    FROM (SELECT *, unnest(itemset) AS consequent FROM sets)
)
SELECT
    antecedent,
    consequent,
    cut.n_baskets,
    cut.support,
    cut.n_baskets / given.n_baskets AS confidence,
    confidence / alone.support AS lift
FROM cut
JOIN sets AS given ON given.itemset = antecedent
JOIN sets AS alone ON alone.itemset = [consequent]
WHERE 5 * cut.n_baskets >= 3 * given.n_baskets
