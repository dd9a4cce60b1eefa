"""Column expressions shared by the jobs: measures, durations, thumbnails, times."""
