"""End-to-end analyses: each query takes a session and a data folder and returns a DataFrame.

The data folder holds ``monthly_panel``, ``monthly_panel_num`` and ``area_codes`` as Parquet.
Most analyses start from the long panel; the functions ending in ``_of`` take an already built
long panel instead, so a caller running many analyses builds it once.
"""
