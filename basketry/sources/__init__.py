"""Table schemas, readers and versioned writers."""
