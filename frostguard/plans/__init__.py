"""Jobs and queries: each composes operators into one Spark plan per step."""
