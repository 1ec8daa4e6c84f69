"""Column-level helpers shared by the operators."""

from gridlens.functions.dates import month_start, ntz_literal, ole_date, parse_horizon_date
from gridlens.functions.globs import glob_to_regex, matches_any
from gridlens.functions.status import TERMINAL_STATUSES, is_terminal

__all__ = ["glob_to_regex", "matches_any", "month_start", "ntz_literal", "ole_date", "parse_horizon_date",
           "TERMINAL_STATUSES", "is_terminal"]
