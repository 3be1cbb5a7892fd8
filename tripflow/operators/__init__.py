"""DataFrame operators: conformance, geocoding, analytics, profiles, resampling."""
