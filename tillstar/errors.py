"""Exception types that let schedulers and operators distinguish job failures."""


class JobError(Exception):
    """A job failed for a known reason without modifying the published tables."""


class MissingInputError(JobError):
    """A source directory, staged extract or published table does not exist."""


class HiddenFilesError(JobError):
    """A source contains CSV files that Spark would skip as hidden. Rename them to load them."""


class InvalidRecordsError(JobError):
    """A strict load found invalid records. ``reasons`` maps each reject reason to its count."""

    def __init__(self, reasons: dict[str, int], quarantine: str):
        self.reasons = reasons
        self.quarantine = quarantine
        self.n_invalid = sum(reasons.values())
        summary = ", ".join(
            f"{reason} ({count})" for reason, count in sorted(reasons.items())
        )
        super().__init__(
            f"{self.n_invalid} invalid records: {summary}. See {quarantine}"
        )


class ConflictError(JobError):
    """The stored state no longer matches the state this job started from."""
