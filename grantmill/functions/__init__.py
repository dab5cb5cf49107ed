"""Column expressions for the loosely typed values, arrays, text and coordinates in patent documents."""
