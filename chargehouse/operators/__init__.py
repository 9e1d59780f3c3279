"""DataFrame operators shared by the jobs, independent of where tables are stored."""
