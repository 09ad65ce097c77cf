"""Column expressions shared by batch and streaming jobs, so each rule is defined once."""
