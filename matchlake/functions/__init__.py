"""Column -> Column functions: text cleaning, time parsing and match features."""
