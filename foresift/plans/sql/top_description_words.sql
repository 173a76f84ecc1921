SELECT word, n FROM $word_frequency_job ORDER BY n DESC, word LIMIT 20
