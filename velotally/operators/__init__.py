"""DataFrame transforms shared by the reports, jobs and streams."""
