"""Data quality checks, audits and repairs for constraints that file-based tables cannot enforce."""
