"""Stage errors raised by the catalogue jobs."""


class EtlError(Exception):
    """Base class of all catalogue job errors."""


class ExtractionError(EtlError):
    """A source file is missing, empty or malformed."""


class TransformationError(EtlError):
    """The cleaning step cannot run or a value cannot be converted without loss."""


class LoadError(EtlError):
    """The target table could not be replaced; the previous table is kept."""
