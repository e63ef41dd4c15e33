"""Column expressions shared by the jobs: text cleanup, receipt numbers, money."""
