"""Star schema models as logical plans, and the jobs that materialize and refresh the fact table."""
