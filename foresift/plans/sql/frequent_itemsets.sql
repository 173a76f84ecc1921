SELECT * FROM $common_itemsets WHERE support >= 0.5
