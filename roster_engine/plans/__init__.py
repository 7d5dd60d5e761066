"""Multi-step jobs: the exactly-once load, exports, layout and the full run."""
