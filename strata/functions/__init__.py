"""Column expressions shared by the jobs: text cleaning, time formatting, money."""
