"""Exception raised by jobs whose input is unusable."""


class DataQualityError(Exception):
    """A fatal data quality failure. The job aborts and leaves its previous output unchanged."""
