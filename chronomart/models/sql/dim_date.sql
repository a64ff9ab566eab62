SELECT * FROM {calendar_days} WHERE year_number BETWEEN 2026 AND 2028
