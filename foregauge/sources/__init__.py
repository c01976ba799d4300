"""Readers and writers: tables, the raw archive, the city list, the service and databases."""
