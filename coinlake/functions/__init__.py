"""Column expressions shared by the operators: numbers, times, JSON and symbols."""
