"""The six demand reports and the jobs that write them."""
