"""Structured Streaming jobs over arriving readings and uploads, each keeping
its progress and state in a checkpoint folder."""
