"""Column expressions shared by the operators: time, text and payload helpers."""
