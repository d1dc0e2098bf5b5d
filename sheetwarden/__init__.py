"""Spark jobs for quality assurance of survey workbooks submitted through tickets."""

from sheetwarden.options import HelpLink, Options
from sheetwarden.session import build_session, local_session
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.version import __version__

__all__ = [
    "HelpLink",
    "Options",
    "Warehouse",
    "__version__",
    "build_session",
    "local_session",
]
