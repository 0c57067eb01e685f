"""Multi-stage batch jobs that read a folder of tables and store their results."""
