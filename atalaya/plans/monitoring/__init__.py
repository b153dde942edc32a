"""Jobs for the sensor topic: event publishing, live monitoring, additional feeds and topic audits.

A feed builder takes a stream of ``schemas.MESSAGE_SCHEMA`` rows and an output directory, and
returns a ``Feed`` for ``run_feeds``. Windows use the record timestamp, ``kafka_timestamp``, because
payload timestamps can have significant clock skew.
"""
