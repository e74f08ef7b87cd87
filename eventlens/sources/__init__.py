"""Readers for the landed tables, uploaded text files and Kafka topics."""
