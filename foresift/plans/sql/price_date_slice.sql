SELECT * FROM $current_bars WHERE bar_date BETWEEN DATE '2017-06-01' AND DATE '2017-06-20'
