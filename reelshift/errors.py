"""Exceptions that abort a job."""


class MissingColumnsError(LookupError):
    """A source table is missing required columns."""


class TooManyIdsError(OverflowError):
    """The number of distinct ids exceeds the range of the target's key type."""


class UnknownCountryError(LookupError):
    """A new store references a country that does not exist in the source."""


class VerificationError(RuntimeError):
    """The written tables do not match the job's expected result."""
