"""Jobs that compose operators to process theft reports, stored readings and the sensor topic.

Each subpackage contains DataFrame transformations and a ``queries`` module that runs them on the
tables in a data directory. Its ``sql`` directory holds equivalent DuckDB SQL to validate results.
"""
