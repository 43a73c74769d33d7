"""Generic DataFrame operators that take column names and do not depend on the passenger schema."""
