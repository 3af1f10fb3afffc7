"""The jobs, by subject. Each can be called with a session and the folder that holds the tables.

Jobs that store something take an ``output_dir``. Given the same one again, they carry on from what
is stored there; without one, they write to a new place in the session's shared folder.
"""
