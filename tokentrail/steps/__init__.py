"""Individual job and report steps, each runnable against a data directory.

Each step calls the same functions as the jobs and returns the intermediate result, so an
unexpected total can be traced back to the step that caused it.
"""
