"""Column expressions for dates, money, text and validity periods, using only Spark built-in functions."""
