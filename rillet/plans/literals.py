"""Literal text that the jobs' outputs are defined by, stated in one place."""

# Lines holding this substring (case-sensitive) are dropped by the cleanup jobs.
BLOCKED_SUBSTRING = "xczv"

# Fan-out branches: each branch appends its suffix to the name.
BRANCH_SUFFIXES = {"star": "**", "well": "####"}

# Answer prefix of echo requests.
ECHO_PREFIX = "echo:"

# Prefixes of the derived user name and department name.
USER_NAME_PREFIX = "U-"
DEPT_NAME_PREFIX = "D-"

# Prefix and suffix around a counter value turned into text.
NAME_PREFIX = "Name:"
TAG_SUFFIX = "####"
