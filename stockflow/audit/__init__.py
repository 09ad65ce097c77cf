"""Data quality checks on whole tables and topics. Bad rows are reported and never fail a job."""
