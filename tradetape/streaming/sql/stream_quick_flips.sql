SELECT * EXCLUDE (micros) FROM ({{hold_pairs}}) WHERE micros <= 300000000
