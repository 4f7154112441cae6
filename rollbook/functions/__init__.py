"""Column expressions for cleaning and parsing raw sheet cells."""
