"""Column expressions shared by the operators: parsing, JSON kinds, text terms, formats, time."""
