"""Column expressions: reading and editing JSON, splitting documents and describing changes."""
