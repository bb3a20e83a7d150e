"""Daily batch jobs: the database extract, the log extract and the run that orchestrates them."""
