"""Job entry points that read from and write to folders.

Each job overwrites only its own named outputs and leaves the rest of the output folder untouched.
"""
