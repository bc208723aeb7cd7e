"""DataFrame transformations.

A time series is a DataFrame with a timestamp column ``ds``. ``keys`` lists the non-null columns that
identify a series; pass ``()`` for a DataFrame that holds a single series.

Raw readings can be arbitrarily dense, so no operator collects a whole raw series in one task. Once a
series is resampled to one row per hour, it has at most 8,784 rows per year regardless of its source
frequency. Operators that rely on this bound document it.
"""
