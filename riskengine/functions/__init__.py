"""Column expressions shared by all layers. Each is made of built-in functions only."""
