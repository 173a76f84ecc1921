SELECT * FROM $long_tail_rules WHERE support >= 0.5
