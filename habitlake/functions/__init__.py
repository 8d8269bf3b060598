"""Column expressions: JSON access, message text rules, time keys and exact arithmetic."""
