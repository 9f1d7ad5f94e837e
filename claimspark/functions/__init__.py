"""Column expressions shared by the jobs: text cleaning, null-safe tests, dates, ranks."""
