"""Column expressions shared by the jobs: measures, comparisons, day keys."""
