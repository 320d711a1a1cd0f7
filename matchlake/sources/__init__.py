"""Storage I/O for the bronze folder, the warehouse, extracts and exports."""
