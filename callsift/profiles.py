"""Load profiles: the two dialects call files arrive in.

``standard`` is a file picked up from a local landing folder: the comment column is
removed after parsing, three missing-value tokens, backslash escapes honoured, long
rows truncated, undecodable text recovered through an encoding fallback.

``line_cut`` is a remote drop: every physical line is cut at the comment header's
position before parsing, nineteen missing-value tokens, no escape character, long
rows dropped, undecodable bytes dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from callsift.functions.text import LINE_CUT_NULL_TOKENS, STANDARD_NULL_TOKENS


@dataclass(frozen=True)
class Profile:
    """How files are read. Without ``encoding``, each file's bytes decide its encoding."""

    name: str
    null_tokens: tuple[str, ...]
    backslash_escape: bool
    cut_lines_at_comment: bool
    drop_long_rows: bool
    lossy_decode: bool
    encoding: str | None = None


STANDARD = Profile(
    name="standard",
    null_tokens=STANDARD_NULL_TOKENS,
    backslash_escape=True,
    cut_lines_at_comment=False,
    drop_long_rows=False,
    lossy_decode=False,
)

LINE_CUT = Profile(
    name="line_cut",
    null_tokens=LINE_CUT_NULL_TOKENS,
    backslash_escape=False,
    cut_lines_at_comment=True,
    drop_long_rows=True,
    lossy_decode=True,
)

PROFILES = {p.name: p for p in (STANDARD, LINE_CUT)}


def get_profile(profile: str | Profile) -> Profile:
    if isinstance(profile, Profile):
        return profile
    try:
        return PROFILES[profile]
    except KeyError:
        raise ValueError(f"unknown profile {profile!r}; expected one of {sorted(PROFILES)}") from None
