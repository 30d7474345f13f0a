"""Data-quality checks. They report violations without modifying data or failing the pipeline."""
