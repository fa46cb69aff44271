"""Structured Streaming jobs: the live listener, and tables updated incrementally from the ledger.

Late data is always accepted, so no job uses a watermark. Each takes ``until_idle``: if true, the
query processes all available data and then stops; otherwise it runs until it is stopped.
"""
