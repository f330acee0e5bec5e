"""Table-generic operators: gap-free keys, constraint checks, change application and merges."""
