"""Source readers. Every input is read with an explicit schema; schemas are never inferred."""
