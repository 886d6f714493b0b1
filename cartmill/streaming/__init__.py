"""Tables updated incrementally by Structured Streaming as files arrive.

These tables accept arbitrarily late data, so there are no watermarks: state is a few values per
key, stored on disk. Results do not depend on micro-batch boundaries.
"""
