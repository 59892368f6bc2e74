"""SQL expressions that parse vertex ids from a text column named ``line``.

Each line is validated with a single regular expression, which Spark compiles once, and only its first
two tokens are extracted. This is much cheaper than splitting every line into an array.
"""

from __future__ import annotations

from dataclasses import dataclass

_ID = "[+-]?[0-9]++"


@dataclass(frozen=True)
class LineFormat:
    """Builds SQL expressions for parsing lines delimited by ``separator``.

    By default, the first two tokens must be valid ids without trimming, and extra tokens are ignored.
    With ``strict``, there must be exactly two, but they may be padded with spaces and control characters.
    Trailing separators are always ignored.
    """

    separator: str = " "
    strict: bool = False

    def __post_init__(self) -> None:
        if (
            len(self.separator) != 1
            or ord(self.separator) > 0xFFFF
            or self.separator in "+-0123456789"
        ):
            raise ValueError(
                f"the separator must be one character that is not part of an id, not {self.separator!r}"
            )

    def ends(self) -> str:
        """Return SQL for a ``src, dst`` struct. For a malformed line, the struct or one of its fields is null."""
        sep = self._escaped
        if self.strict:
            padding = rf"[\x00-\x20&&[^{sep}]]*+"
            pattern = rf"{padding}{_ID}{padding}{sep}{padding}{_ID}{padding}{sep}*+\z"
        else:
            pattern = rf"{_ID}{sep}{_ID}(?:{sep}|\z)"
        src_token = f"substring_index(line, '{sep}', 1)"
        dst_token = f"substring_index(substring_index(line, '{sep}', 2), '{sep}', -1)"
        edge_struct = f"struct(try_cast({src_token} AS bigint) AS src, try_cast({dst_token} AS bigint) AS dst)"
        return f"if({_starts_with(pattern)}, {edge_struct}, NULL)"

    def has_at_most(self, n_tokens: int) -> str:
        """Return a SQL predicate that checks whether the line has at most ``n_tokens`` tokens."""
        sep = self._escaped
        return _starts_with(f"[^{sep}]*+{sep}?+" * n_tokens + rf"{sep}*+\z")

    @property
    def _escaped(self) -> str:
        """The separator as a Unicode escape, valid in both SQL string literals and regular expressions."""
        return f"\\u{ord(self.separator):04x}"


def _starts_with(pattern: str) -> str:
    return rf"(line RLIKE r'\A{pattern}')"
