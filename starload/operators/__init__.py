"""Generic DataFrame operators, independent of any warehouse schema."""
