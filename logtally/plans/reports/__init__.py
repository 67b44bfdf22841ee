"""The five CSV reports and the batch jobs that generate them in bulk."""
