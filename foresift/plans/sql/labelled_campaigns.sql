SELECT * FROM $valid_campaigns WHERE split = 'train' AND final_status IN (0, 1)
