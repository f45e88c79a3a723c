"""Column expressions for money, dates, labels and exact arithmetic, using only built-in Spark functions."""
