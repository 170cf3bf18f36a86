"""Streaming versions of the jobs. Results do not depend on arrival order, micro-batch boundaries or restarts."""
