"""Framed Avro messages: the wire format for rows published to topics."""
