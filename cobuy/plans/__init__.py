"""Table-level jobs: each takes a session and the folder holding the input tables.

Every job returns a DataFrame; jobs that also write tables or files take an
optional output folder and otherwise write to a fresh folder under the
session's output root (see :mod:`cobuy.session`).
"""
