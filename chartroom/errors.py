"""Exception types that let a scheduler distinguish between failure modes."""


class ChartroomError(Exception):
    """Base class for all errors that jobs raise explicitly."""


class MissingInputError(ChartroomError):
    """A job's input is missing; a retry may succeed once it has arrived."""


class ConcurrentWriteError(ChartroomError):
    """Another job modified a table concurrently; retry this job."""
