"""wxstar: nested JSON weather forecasts to a checked, incrementally kept
star schema on Spark. Ready-to-run jobs live in ``wxstar.jobs``."""
