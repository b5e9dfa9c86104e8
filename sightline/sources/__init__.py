"""Reading the input tables and writing report files."""
