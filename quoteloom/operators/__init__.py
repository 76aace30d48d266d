"""Generic DataFrame operators, parameterized by column name and free of market-specific logic."""
