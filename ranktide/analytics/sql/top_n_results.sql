SELECT * EXCLUDE (age_days, band) FROM ({{entries}}) WHERE rank <= 100
