"""Generic DataFrame operators and models, independent of any specific table."""
