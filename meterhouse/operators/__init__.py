"""Generic DataFrame operators, independent of the trip schema and parameterized by column name."""
