"""Reading raw extracts, the nested aircraft catalogue, and writing tables."""
