"""Column expressions shared by every layer: money, dates, masking, casts and JSON values."""
