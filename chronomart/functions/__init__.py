"""Column expressions shared by all models: keys, money and timezone-naive timestamps."""
