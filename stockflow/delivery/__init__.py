"""Alert delivery to purchasing: request payloads, notification channels and HTTP transport."""
