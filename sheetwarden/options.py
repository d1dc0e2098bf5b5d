"""Settings shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any

from sheetwarden.version import __version__

MIB = 1024 * 1024


@dataclass(frozen=True)
class HelpLink:
    """A link shown on failed runs; if `dataset_type` is set, the run's type must contain it."""

    title: str
    url: str
    dataset_type: str | None = None


@dataclass(frozen=True)
class Options:
    """Per-deployment configuration.

    Attributes:
        max_file_bytes: Maximum size of a dataset to load or a report to upload.
        max_retries: Maximum number of deliveries processed per message before dead-lettering.
        max_detail_rows: Maximum number of detail rows per report, shared across all rules.
        force_validation: Validate even if the ticket has an up-to-date report.
        allowed_hosts: Allowlist of URL authorities for following scraped and secure links.
        repository_host: Host that workbook links on repository pages must point to.
        repository_label: Phrase identifying the form question that holds the repository page.
        type_label: Phrase identifying the form question that holds the dataset type.
        type_keywords: Dataset types matched within a longer answer, in order of precedence.
        report_prefix: Prefix for report file names.
        service_version: Version shown on reports and comments.
        spec_version: Version of the dataset specs, recorded on built-in validation runs.
        validator_version: Version of the rules, recorded on built-in validation runs.
        clock: Validation date string to record on those runs; the current UTC date if empty.
        help_links: Links shown on failed runs, in display order.
        call_seconds: Timeout for a single external validator call.
        call_bytes: Memory limit for an external validator call, multiplied by the attempt number.
            0 disables the limit. Any other value requires Linux executors.
        log_days: Log retention period in days, excluding the current day.
        open_calls: Maximum concurrent external validator calls per task. A new call starts only
            after all open calls have been idle for `call_seconds / open_calls`. With 1, calls
            run sequentially.
    """

    max_file_bytes: int = 250 * MIB
    max_retries: int = 3
    max_detail_rows: int = 50_000
    force_validation: bool = False
    allowed_hosts: tuple[str, ...] = ("repo.example", "share.example")
    repository_host: str = "repo.example"
    repository_label: str = "data repository"
    type_label: str = "dataset type"
    type_keywords: tuple[str, ...] = ("jmmi", "msna", "esnfi")
    report_prefix: str = "Validation_Report_"
    service_version: str = "unknown"
    spec_version: str = "unknown"
    validator_version: str = __version__
    clock: str = ""
    help_links: tuple[HelpLink, ...] = (
        HelpLink("User guide", "https://docs.example/guide"),
        HelpLink("Common errors", "https://docs.example/errors"),
        HelpLink("Market template", "https://docs.example/market", dataset_type="jmmi"),
    )
    call_seconds: int = 300
    call_bytes: int = 0
    log_days: int = 30
    open_calls: int = 32

    def __post_init__(self) -> None:
        for option in fields(self):
            value = getattr(self, option.name)
            expected_type = type(option.default)
            if type(value) is not expected_type:
                raise TypeError(
                    f"{option.name} must be of type {expected_type.__name__}, not {value!r}"
                )
            if expected_type is int and value < 0:
                raise ValueError(f"{option.name} must not be negative")

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> Options:
        """Build options from parsed JSON or TOML; an unknown key raises `TypeError`."""
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in settings.items()
        }
        if "help_links" in values:
            values["help_links"] = tuple(
                HelpLink(**link) for link in values["help_links"]
            )
        return cls(**values)


DEFAULT_OPTIONS = Options()
