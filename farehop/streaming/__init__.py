"""Incremental jobs on Structured Streaming: ingesting the leg log, decoding
responses as they land, maintaining first-quote fares and refreshing each
trip's round trips when its legs change."""
