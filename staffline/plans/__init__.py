"""End-to-end staffing plans built from the operators."""
