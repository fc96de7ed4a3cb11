"""The reports, grouped by subject.

Every function takes typed DataFrames (``match_sides`` and ``appearances``
shaped) and parameters, and returns a lazy DataFrame; none runs an action.
Where a report can be stated as plain SQL, the module also holds that SQL
as a constant named after what it computes, used to test the report.
"""
