"""Column expressions shared by the operators: rounding, trailing windows and text parsing."""
