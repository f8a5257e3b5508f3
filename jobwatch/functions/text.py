"""Text expressions: id matching, description cleanup and command summaries.

The scheduler's catalog compares text ignoring case and trailing spaces, so
every comparison of names, subsystems and command prefixes goes through
:func:`name_key`. Command summaries pick the package name out of a package
step's command line; a command that lacks the expected markers is returned
unchanged instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The scheduler's placeholder for a job without a description.
PLACEHOLDER_DESCRIPTION = "No description available."
# Prefix of the executing report's message, followed by the requester.
REQUEST_MESSAGE_PREFIX = "[requestSourceID]: "
# Closing marker of the quoted package path in a package step's command:
# a backslash and two double quotes.
PACKAGE_PATH_END = '\\""'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def job_key(job_id: Column | str) -> Column:
    """Join key for job ids, which differ in case between tables."""
    return F.lower(_col(job_id))


def name_key(c: Column | str) -> Column:
    """Comparison form of catalog text: lower case, trailing spaces dropped."""
    return F.lower(F.rtrim(_col(c)))


def clean_description(description: Column | str) -> Column:
    """'' for the placeholder description; any other value, NULL included, as is."""
    d = _col(description)
    return F.when(name_key(d) == PLACEHOLDER_DESCRIPTION.lower(), F.lit("")).otherwise(d)


def lower_or_empty(c: Column | str) -> Column:
    """Lower-cased text, with NULL turned into ''."""
    return F.coalesce(F.lower(_col(c)), F.lit(""))


def request_message(request_source_id: Column | str) -> Column:
    """Message naming who requested a run; NULL when the requester is unknown."""
    return F.concat(F.lit(REQUEST_MESSAGE_PREFIX), _col(request_source_id))


def _package_name(command: Column) -> tuple[Column, Column]:
    """Package name in a command, and whether it could be extracted.

    The name is the text before the first closing marker, after that text's
    last backslash. Extraction needs both the marker and a backslash.
    """
    head = F.substring_index(command, PACKAGE_PATH_END, 1)
    ok = (F.instr(command, PACKAGE_PATH_END) > 0) & (F.instr(head, "\\") > 0)
    return F.substring_index(head, "\\", -1), ok


def running_command_summary(subsystem: Column | str, command: Column | str) -> Column:
    """Command as the executing report shows it.

    Package steps show their package name (case kept); when the command has
    no closing marker or no backslash before it, the command is shown as is.
    Every other step shows its command. A missing command is ''.
    """
    cmd = _col(command)
    name, ok = _package_name(cmd)
    is_package = name_key(subsystem) == "ssis"
    return (
        F.when(cmd.isNull(), F.lit(""))
        .when(is_package & ok, name)
        .otherwise(cmd)
    )


def failed_command_summary(subsystem: Column | str, command: Column | str) -> Column:
    """Command as the failed report shows it.

    SQL steps show the command. Package steps run from the catalog show the
    package name tagged ``(isserver)``; those run from a file show the last
    path part through the first 'dtsx' tagged ``(file)``; if the needed marker,
    'dtsx' or backslash is missing, the command is shown untagged. Other
    package steps show the command, and every other kind of step shows ''.
    """
    cmd = _col(command)
    kind = name_key(subsystem)
    name, name_ok = _package_name(cmd)
    from_catalog = name_key(F.left(cmd, F.lit(10))) == "/isserver"
    from_file = name_key(F.left(cmd, F.lit(5))) == "/file"
    dtsx_at = F.instr(F.lower(cmd), "dtsx")
    through_dtsx = F.left(cmd, dtsx_at + 3)
    file_ok = (dtsx_at > 0) & (F.instr(through_dtsx, "\\") > 0)
    file_name = F.substring_index(through_dtsx, "\\", -1)
    package = (
        F.when(from_catalog & name_ok, F.concat(name, F.lit(" (isserver)")))
        .when(from_catalog, cmd)
        .when(from_file & file_ok, F.concat(file_name, F.lit(" (file)")))
        .otherwise(cmd)
    )
    return F.when(kind == "tsql", cmd).when(kind == "ssis", package).otherwise(F.lit(""))


def retired_name(name: Column | str) -> Column:
    """True for retired job names: ``ZZ_%`` or ``ZZZ_%`` with ``_`` any character.

    Case is ignored, so any name of three or more characters starting 'zz'
    matches. NULL names give NULL, which filters drop.
    """
    n = F.lower(_col(name))
    return n.like("zz_%") | n.like("zzz_%")


# Rules that reduce a step's failure message to its recurring pattern, applied
# in order as (regular expression, replacement). They drop the run-specific
# prefix naming the account, the start/finish/elapsed clock readings and the
# row counts, then stand '#' for every hexadecimal and decimal number, and
# finally fold runs of white space into one space.
MESSAGE_PATTERN_RULES = [
    (r"^Executed as user: [^.]*\.", ""),
    (r"Started: +[0-9:]+ +Finished: +[0-9:]+ +Elapsed: +[0-9.]+ seconds\.", ""),
    (r"\([0-9]+ rows? affected\)\.?", ""),
    (r"0x[0-9A-Fa-f]+", "#"),
    (r"[0-9]+", "#"),
    (r"\s+", " "),
]


def message_pattern(message: Column | str) -> Column:
    """The failure message with account, clock readings, counts and numbers blanked.

    Two failures of the same kind (the same deadlock, the same truncated
    column, the same expired login) give the same pattern even when their
    times, row counts and codes differ. NULL stays NULL.
    """
    m = _col(message)
    for pattern, replacement in MESSAGE_PATTERN_RULES:
        m = F.regexp_replace(m, pattern, replacement)
    return F.trim(m)
